"""Write rejected admissions to the dead-letter table so that no record is silently dropped."""

from pyspark.sql import DataFrame

from wardmart.cleansing.admissions import dead_letters
from wardmart.operators.projection import distinct_dates
from wardmart.sources.scratch import materialize, working_folder
from wardmart.sources.warehouse import Warehouse


def store_dead_letters(warehouse: Warehouse, raw_admissions: DataFrame) -> None:
    """Overwrite the dead-letter partition for each run date in `raw_admissions`.

    A partition is cleared if all records for its date are now valid. Other dates are unchanged.
    """
    table = warehouse.dead_letters
    run_dates = distinct_dates(raw_admissions, "run_date") if table.exists() else ()
    with working_folder(warehouse.spark) as work_dir:
        table.replace_partitions(
            materialize(dead_letters(raw_admissions), work_dir), covering=run_dates
        )
