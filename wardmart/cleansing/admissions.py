"""Split raw admissions into valid, typed rows and dead letters."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ADMISSION_IDS, ADMISSIONS
from wardmart.functions.dates import (
    STANDARD_FORMATS,
    DateFormat,
    length_of_stay,
    parse_date,
)
from wardmart.functions.text import clean_text, isin_ignore_case, strip
from wardmart.operators.projection import evaluate_once
from wardmart.sources.scratch import COMPACT_CODEC, materialize, working_folder

MISSING_FIELDS = "missing_fields"
INVALID_DATES = "invalid_dates"
BLANK_ID = "blank_id"
CORRUPT = "corrupt"


def validate_admissions(
    raw_df: DataFrame, formats: Sequence[DateFormat] = STANDARD_FORMATS
) -> DataFrame:
    """Add the parsed dates `admitted` and `discharged`, and a `reject_reason` (null if valid).

    A null required field takes precedence over an unparseable date. Blank strings count as present.
    """
    text_cols = {
        "admitted_text": strip("admission_date"),
        "discharged_text": strip("discharge_date"),
    }
    parsed_df = evaluate_once(
        raw_df.withColumns(text_cols),
        admitted=parse_date(F.col("admitted_text"), formats),
        discharged=parse_date(F.col("discharged_text"), formats),
    )
    has_missing_fields = F.expr(
        " OR ".join(f"{field} IS NULL" for field in ADMISSIONS.required)
    )
    has_invalid_dates = F.expr("admitted IS NULL OR discharged IS NULL")
    return parsed_df.withColumn(
        "reject_reason",
        F.when(has_missing_fields, MISSING_FIELDS).when(
            has_invalid_dates, INVALID_DATES
        ),
    )


@contextmanager
def screened_once(raw_df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `validate_admissions` for a `with` block, so two outputs parse the files once."""
    with working_folder(raw_df.sparkSession) as work_dir:
        validated_df = validate_admissions(raw_df).drop(
            "admitted_text", "discharged_text"
        )
        yield materialize(validated_df, work_dir, COMPACT_CODEC)


def require_admission_id(validated_df: DataFrame) -> DataFrame:
    """Also reject rows with a blank `admission_id`, for jobs that use it as the record key."""
    blank_id_reason = F.when(strip("admission_id") == "", BLANK_ID)
    return validated_df.withColumn(
        "reject_reason", F.coalesce("reject_reason", blank_id_reason)
    )


def accepted(validated_df: DataFrame, keep: Sequence[str] = ("run_date",)) -> DataFrame:
    """Return the valid rows from `validate_admissions`, typed, with the `keep` columns appended."""
    return validated_df.filter("reject_reason IS NULL").select(
        *(clean_text(name).alias(name) for name in ADMISSION_IDS),
        F.col("admitted").alias("admission_date"),
        F.col("discharged").alias("discharge_date"),
        length_of_stay("admitted", "discharged").alias("length_of_stay"),
        isin_ignore_case("readmission_flag", "true").alias("readmission_flag"),
        *keep,
    )


def rejected(validated_df: DataFrame, keep: Sequence[str] = ("run_date",)) -> DataFrame:
    """Return the invalid rows from `validate_admissions` with raw values and reject reasons."""
    missing_fields = [F.when(F.isnull(field), field) for field in ADMISSIONS.required]
    return validated_df.filter("reject_reason IS NOT NULL").select(
        *ADMISSIONS.fields,
        *keep,
        "reject_reason",
        F.concat_ws(",", *missing_fields).alias("missing_fields"),
    )


def clean_admissions(raw_df: DataFrame) -> DataFrame:
    """Return valid admissions with trimmed IDs, parsed dates and length of stay."""
    return accepted(validate_admissions(raw_df))


def dead_letters(raw_df: DataFrame) -> DataFrame:
    """Return exactly the rows that `clean_admissions` filters out."""
    return rejected(validate_admissions(raw_df))


def stamp_ingested_at(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add the same `ingested_at` timestamp to every row, defaulting to the current time."""
    return df.withColumn("ingested_at", F.lit(ingested_at or datetime.now(UTC)))
