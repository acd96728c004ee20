"""Tests that the ML models outperform simple baselines on a holdout period."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    RUN_DATE,
    make_admission,
    assert_same_table,
    run_reference_query,
    get_physical_plan,
    raw,
    collect_sorted_rows,
    run_sql,
)
from wardmart import sql_definitions
from wardmart.cleansing.admissions import clean_admissions
from wardmart.history import History
from wardmart.learning import forecast, queries, risk, segments, stay_length
from wardmart.mart.models import current_stays, patient_ages
from wardmart.sources.scratch import create_local_relation


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def load_reference_with_recency(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run a reference query, adding days from each stay's start and end to the latest run date."""
    return run_sql(
        f"""SELECT *, today - admission_date AS began,
                   today - greatest(admission_date, discharge_date) AS ended
            FROM ({sql_definitions.build_statement(query_name)}),
                 (SELECT max(run_date) AS today FROM raw_admissions)""",
        data_dir,
    ).to_pandas()


def predict_department_means(
    train_df: pd.DataFrame, test_df: pd.DataFrame, label_col: str
) -> pd.Series:
    means = train_df.groupby("department_id")[label_col].mean()
    return test_df.department_id.map(means).fillna(train_df[label_col].mean())


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_readmission_risk_outperforms_department_rate(spark, data_dir):
    stays_df = (
        load_reference_with_recency("returned_stays", data_dir)
        .set_index("admission_id")
        .sort_index()
    )
    scores_df = queries.readmission_risk(spark, data_dir).toArrow().to_pandas()
    scores_df = scores_df.set_index("admission_id").sort_index()
    pd.testing.assert_series_equal(
        scores_df.returned, stays_df[stays_df.ended.between(60, 365)].returned
    )
    assert scores_df.risk.between(0, 1).all()

    non_outlier_df = stays_df[stays_df.groupby("patient_id").transform("size") <= 100]
    test_df = non_outlier_df.join(scores_df.risk, how="inner")
    baseline = predict_department_means(
        stays_df[stays_df.ended >= 396], test_df, "returned"
    )
    auc_gain = compute_roc_auc(test_df.risk, test_df.returned) - compute_roc_auc(
        baseline, test_df.returned
    )
    print(f"area under the curve is {auc_gain:.3f} above the baseline's")
    assert auc_gain >= 0.02


def test_length_of_stay_model_outperforms_department_mean(spark, data_dir):
    stays_df = (
        load_reference_with_recency("merge_admissions", data_dir)
        .set_index("admission_id")
        .sort_index()
    )
    stays_df["log_days"] = np.log1p(stays_df.length_of_stay)
    test_df = stays_df[stays_df.began.between(0, 365)]
    predictions_df = (
        queries.length_of_stay_estimate(spark, data_dir).toArrow().to_pandas()
    )
    predictions_df = predictions_df.set_index("admission_id").sort_index()
    pd.testing.assert_series_equal(
        predictions_df.length_of_stay, test_df.length_of_stay
    )
    assert predictions_df.estimated_days.between(0, 1000).all()

    baseline = predict_department_means(
        stays_df[stays_df.ended > 365], test_df, "log_days"
    )
    log_mae = (np.log1p(predictions_df.estimated_days) - test_df.log_days).abs().mean()
    error_ratio = log_mae / (baseline - test_df.log_days).abs().mean()
    print(f"the error is {error_ratio:.3f} times the baseline's")
    assert error_ratio <= 0.95


def test_forecast_error_is_bounded_relative_to_yearly_mean(spark, data_dir):
    fact_df = load_reference_with_recency("clean_admissions", data_dir)
    result_df = queries.admission_forecast(spark, data_dir).toArrow().to_pandas()
    assert len(result_df) == 56 * len(run_reference_query("dim_departments", data_dir))
    daily_counts = fact_df[fact_df.began.between(64, 119)].value_counts(
        ["department_id", "admission_date"]
    )
    keys = zip(result_df.department_id, result_df.forecast_date, strict=True)
    assert result_df.actual.tolist() == [daily_counts.get(key, 0) for key in keys]
    assert result_df.forecast.between(0, 1e9).all()

    prior_year_means = (
        fact_df[fact_df.began.between(120, 483)].department_id.value_counts() / 364
    )
    baseline = result_df.department_id.map(prior_year_means).fillna(0)
    error_ratio = ((result_df.forecast - result_df.actual) ** 2).sum() / (
        (baseline - result_df.actual) ** 2
    ).sum()
    print(f"the squared error is {error_ratio:.3f} times the baseline's")
    # With few admissions, sampling noise dominates both errors, so use a looser threshold.
    assert error_ratio <= (0.8 if result_df.actual.sum() >= 10_000 else 1.2)


def test_segments_are_compact(spark, data_dir):
    result_df = queries.patient_segments(spark, data_dir).toArrow().to_pandas()
    result_df = result_df.set_index("patient_id").sort_index()
    features_df = result_df.drop(columns="segment")
    summary_df = (
        run_reference_query("patient_summary", data_dir)
        .to_pandas()
        .query("admissions > 0")
    )
    summary_df = summary_df.set_index("patient_id").sort_index()
    pd.testing.assert_frame_equal(features_df, summary_df[features_df.columns])

    log_features = np.log1p(features_df.clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result_df.segment).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    sq_dists = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    sq_errors = sq_dists[np.arange(len(result_df)), result_df.segment]
    nearest_rate = (sq_errors == sq_dists.min(axis=1)).mean()
    inertia_ratio = sq_errors.sum() / (points**2).sum().sum()
    print(
        f"{nearest_rate:.3f} are nearest to their own centre; {inertia_ratio:.3f} of the spread remains"
    )
    assert nearest_rate >= 0.9
    assert inertia_ratio <= 0.4


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, kinds):
    usage_df = spark.range(20).selectExpr(
        "id AS patient_id",
        *(f"1 + id % {kinds} AS {feature}" for feature in segments.USAGE_FEATURES),
    )
    assignments = set(
        collect_sorted_rows(
            segments.segment_patients(usage_df), "admissions", "segment"
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_risk_features_do_not_leak_future_stays(spark, data_root):
    history = History(spark, str(data_root / "sf0.001"))
    earlier = [make_admission("A1"), make_admission("A2", "2024-01-20", "2024-01-22")]
    later = [
        make_admission("A3", "2024-01-20", "2024-01-21"),
        make_admission("A4", "2024-02-01"),
    ]

    def build_examples(rows):
        stays_df = current_stays(clean_admissions(raw(spark, rows)))
        examples_df = risk.build_risk_examples(
            stays_df, history.patient_ages, history.treatments
        )
        return examples_df.where("admission_id <= 'A2'").toArrow()

    before = build_examples(earlier)
    after = build_examples(earlier + later)
    assert collect_sorted_rows(before, *risk.FEATURES) == collect_sorted_rows(
        after, *risk.FEATURES
    )
    assert collect_sorted_rows(before, "admission_id", "returned") == [
        ("A1", True),
        ("A2", False),
    ]
    assert collect_sorted_rows(after, "admission_id", "returned") == [
        ("A1", True),
        ("A2", True),
    ]


def test_forecast_learns_weekly_seasonality_and_ignores_data_after_cutoff(spark):
    cutoff = date(2024, 6, 30)
    train_dates = [cutoff - timedelta(days_ago) for days_ago in range(400)]
    train_rows = [
        ("busy", day)
        for day in train_dates
        for _ in range(10 if day.weekday() >= 5 else 40)
    ]
    future_rows = [("busy", cutoff + timedelta(1))] * 5000 + [
        ("new", cutoff + timedelta(2))
    ]
    fact_df = create_local_relation(
        spark, train_rows + future_rows, "department_id string, admission_date date"
    )
    departments_df = create_local_relation(
        spark, [("busy",), ("new",)], "department_id string"
    )
    result_df = forecast.forecast_admissions(fact_df, departments_df, cutoff)
    for department, day, _, predicted in result_df.collect():
        expected = 0 if department == "new" else 10 if day.weekday() >= 5 else 40
        assert predicted == pytest.approx(expected, abs=1.5)


def test_forecast_uses_full_history_and_per_department_start_date(spark):
    cutoff = date(2024, 6, 30)

    def make_daily_rows(
        department: str, start_offset: int, end_offset: int, per_day: int
    ) -> list[tuple]:
        return [
            (department, cutoff - timedelta(days_ago))
            for days_ago in range(end_offset, start_offset)
        ] * per_day

    train_rows = make_daily_rows("young", 120, 0, 20) + [
        ("young", date(1024, 5, 1)),
        ("young", date(2023, 5, 1)),
    ]
    train_rows += make_daily_rows("steady", 6 * 365, 0, 6)
    train_rows += make_daily_rows("grown", 4 * 365, 0, 6) + make_daily_rows(
        "grown", 6 * 365, 4 * 365, 2
    )
    fact_df = create_local_relation(
        spark, train_rows, "department_id string, admission_date date"
    )
    result_df = forecast.forecast_admissions(
        fact_df, fact_df.select("department_id").distinct(), cutoff
    )
    means = dict(result_df.groupBy("department_id").avg("forecast").collect())
    assert (means["young"], means["steady"]) == pytest.approx((20, 6), abs=0.01)
    assert means["grown"] > 6.5


def test_length_of_stay_model_fits_long_stays_and_newborns(spark, data_root, tmp_path):
    def make_stays(
        count: int, patient_id: str, department_id: str, discharged: str
    ) -> list[tuple]:
        return [
            make_admission(
                discharged=discharged,
                patient_id=patient_id,
                department_id=department_id,
            )
        ] * count

    records = make_stays(500, "adult", "rehab", "2024-04-30") + make_stays(
        500, "adult", "W1", "2024-01-03"
    )
    records += make_stays(500, "newborn", "W1", "2024-01-15") + make_stays(
        500, "?", "W1", "2024-01-03"
    )
    # Add a few outliers with a mistyped discharge year.
    records += make_stays(5, "adult", "W1", "2099-12-31")
    train_df = clean_admissions(raw(spark, records))
    patient_rows = [("adult", 50, RUN_DATE), ("newborn", 0, RUN_DATE)]
    ages_df = patient_ages(
        create_local_relation(
            spark, patient_rows, "patient_id string, age bigint, run_date date"
        )
    )
    model_args = (
        ages_df,
        History(spark, str(data_root / "sf0.001")).treatments,
        str(tmp_path / "model"),
    )
    stay_length.train_stay_model(train_df, *model_args)
    predictions_df = stay_length.predict_length_of_stay(train_df, *model_args)
    actual = collect_sorted_rows(
        predictions_df.select(
            "department_id", "patient_id", "estimated_days"
        ).distinct()
    )
    assert [days for *_, days in actual] == pytest.approx([2, 2, 14, 120], rel=0.08)


def test_risk_examples_scan_inputs_once_and_match_skew_path(
    spark, data_root, monkeypatch
):
    history = History(spark, str(data_root / "sf0.001"))
    stays_df = history.stored_stays()
    tables = stays_df, history.patient_ages, history.treatments
    single_pass_df = risk.build_risk_examples(*tables)
    assert get_physical_plan(single_pass_df).count("FileScan") == len(tables)
    hashes = [
        value
        for (value,) in collect_sorted_rows(
            stays_df.selectExpr("hash(patient_id)").distinct()
        )
    ]
    monkeypatch.setattr(risk, "crowded_hashes", lambda *_: {"patient_id": hashes})
    assert_same_table(single_pass_df, risk.build_risk_examples(*tables))
