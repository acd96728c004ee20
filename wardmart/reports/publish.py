"""Publish the standard reports as small tables for dashboard tools to read."""

from functools import partial

from pyspark.sql import DataFrame

from wardmart.mart.models import Star
from wardmart.mart.publish import read_star
from wardmart.reports import costs, dashboards, occupancy, stays, trends, workload
from wardmart.session import run_concurrently
from wardmart.sources.tables import Table
from wardmart.sources.warehouse import Warehouse


def build_dashboard_reports(star: Star) -> dict[str, DataFrame]:
    """Build the management dashboard reports, keyed by table name."""
    fact = star.fact
    departments = star.departments
    treatments = star.treatments
    return {
        "avg_stay_by_department": stays.avg_stay_by_department(fact, departments),
        "readmission_rate": trends.readmission_rate(fact),
        "doctor_load": workload.doctor_load(fact, star.doctors),
        "admission_trends": trends.admission_trends(fact),
        "treatment_cost_by_band": costs.treatment_cost_by_band(fact, treatments),
        "department_occupancy": occupancy.department_occupancy(fact, departments),
        "department_scorecard": dashboards.department_scorecard(
            fact, departments, treatments
        ),
        "dashboard_cube": dashboards.dashboard_cube(fact, star.patients, treatments),
        "patient_sketches": dashboards.patient_sketches(fact),
    }


def publish_report(warehouse: Warehouse, name: str, report: DataFrame) -> Table:
    """Overwrite the table reports/<name> with the report."""
    table = warehouse.table(f"reports/{name}", report.schema.toNullable().toDDL())
    table.replace(report)
    return table


def publish_reports(warehouse: Warehouse) -> dict[str, Table]:
    """Recompute the dashboard reports from the stored mart and overwrite their tables."""
    reports = build_dashboard_reports(read_star(warehouse))
    jobs = (
        partial(publish_report, warehouse, name, report)
        for name, report in reports.items()
    )
    return dict(zip(reports, run_concurrently(warehouse.spark, jobs), strict=True))
