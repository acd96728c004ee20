"""Treatment cost reports. Each admission is charged once, regardless of length of stay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardmart.entities import TREATMENTS
from wardmart.operators.latest import nightly_versions
from wardmart.operators.lookup import enrich
from wardmart.operators.percentiles import cumulative_counts, percentile

COST_PERCENTILES = (50, 90, 99)


def _count_by_treatment(
    fact: DataFrame, treatments: DataFrame, *keys: str
) -> DataFrame:
    """Count fact rows per treatment and `keys`, then inner join the treatment dimension."""
    return fact.groupBy("treatment_id", *keys).count().join(treatments, "treatment_id")


def treatment_cost_by_band(fact: DataFrame, treatments: DataFrame) -> DataFrame:
    """Aggregate admissions and cost per cost band, excluding unknown treatments."""
    return (
        _count_by_treatment(fact, treatments)
        .groupBy("cost_band")
        .agg(
            F.sum("count").alias("admissions"),
            F.expr("sum(count * treatment_cost) AS total_cost"),
        )
        .withColumn("avg_cost", F.expr("total_cost / admissions"))
    )


def top_treatments_by_department(
    fact: DataFrame, treatments: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each department's most frequent known treatments, with their share and cost."""
    department_window = Window.partitionBy("department_id")
    rank = F.row_number().over(
        department_window.orderBy(F.desc("count"), "treatment_id")
    )
    return (
        _count_by_treatment(fact, treatments, "department_id")
        .select(
            "department_id",
            rank.cast("bigint").alias("treatment_rank"),
            "treatment_id",
            "treatment_name",
            F.col("count").alias("admissions"),
            (F.col("count") / F.sum("count").over(department_window)).alias("share"),
            F.expr("count * treatment_cost AS total_cost"),
        )
        .filter(F.col("treatment_rank") <= top_n)
    )


def cost_quantiles(fact: DataFrame, treatments: DataFrame) -> DataFrame:
    """Compute cost-per-admission percentiles per department and overall (null `department_id`).

    Costs come from a price list, so counting admissions per treatment gives an exact histogram
    that is smaller than a quantile sketch.
    """
    histogram = (
        _count_by_treatment(fact, treatments, "department_id")
        .withColumn("department_id", F.explode(F.array("department_id", F.lit(None))))
        .groupBy("department_id", "treatment_cost")
        .agg(F.sum("count").alias("count"))
    )
    return (
        cumulative_counts(histogram, ["department_id"], "treatment_cost")
        .groupBy("department_id")
        .agg(
            F.sum("count").alias("admissions"),
            *(
                percentile("treatment_cost", p).alias(f"p{p}_cost")
                for p in COST_PERCENTILES
            ),
        )
    )


def cost_at_admission(fact: DataFrame, treatment_records: DataFrame) -> DataFrame:
    """Return each admission's price as of its admission date, alongside the current price.

    Each treatment's price history is collected from all cleaned records into one array, with at
    most one price per run date. This keeps the point-in-time join many-to-one, so it neither
    fans out the fact table nor sorts it by treatment.
    """
    versions = nightly_versions(
        treatment_records, "treatment_id", TREATMENTS.fields[1:]
    )
    price_history = versions.groupBy("treatment_id").agg(
        F.expr(
            "sort_array(collect_list(struct(run_date, treatment_cost)), false) AS prices"
        )
    )
    return (
        enrich(fact, {"treatment_id": price_history})
        .withColumn(
            "in_force",
            F.expr("get(filter(prices, p -> p.run_date <= admission_date), 0)"),
        )
        .selectExpr(
            "admission_id",
            "treatment_id",
            "admission_date",
            "in_force.run_date AS price_date",
            "in_force.treatment_cost AS cost_then",
            "prices[0].treatment_cost AS cost_now",
        )
    )
