"""Land a drop by copying its data files, unchanged, to the warehouse's raw folder."""

import json
import logging
import re
from dataclasses import asdict, dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.sources import folders
from wardmart.sources.files import StoredFile, copy_files, list_files
from wardmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Data files must be at the top level of a drop and have one of these lowercase extensions.
LANDABLE_PATH = r"[^/]+\.(?:csv|json|jsonl)"


@dataclass(frozen=True)
class LandingResult:
    """File counts for a landed drop. `total` counts eligible data files, `ignored` the rest."""

    run_date: date
    total: int
    success: int
    failed: int
    archived: int
    ignored: int


class LandingError(OSError):
    """Raised when some files could not be landed or archived. All other copies succeeded."""

    def __init__(self, result: LandingResult, errors: dict[str, str]):
        super().__init__(f"{len(errors)} copies failed for {result.run_date}: {errors}")
        self.landing = result
        self.errors = errors


def land_drop(
    warehouse: Warehouse, source: str, run_date: date, archive: bool = False
) -> LandingResult:
    """Copy the CSV and JSON files in `source` to the raw folder for `run_date`.

    Files are not validated, and existing files with the same name are overwritten. With
    `archive`, each landed file is also copied to the archive. Raises FileNotFoundError if
    `source` is missing, and LandingError, after attempting every file, if any copy failed.
    """
    source_files = list_files(folders.qualify_path(warehouse.spark, source))
    data_files = [
        file for file in source_files if re.fullmatch(LANDABLE_PATH, file.name)
    ]
    errors = {}

    def copy_to(root: str, files: list[StoredFile]) -> list[StoredFile]:
        target_dir = folders.qualify_path(warehouse.spark, f"{root}/{run_date}")
        source_by_target = {
            StoredFile(f.name, f"{target_dir}/{f.name}", f.size): f for f in files
        }
        errors.update(
            copy_files(
                warehouse.spark,
                {target.path: [f] for target, f in source_by_target.items()},
            )
        )
        return [target for target in source_by_target if target.path not in errors]

    landed_files = copy_to(warehouse.raw_folder, data_files)
    archived_files = copy_to(warehouse.archive_folder, landed_files) if archive else []
    result = LandingResult(
        run_date,
        total=len(data_files),
        success=len(landed_files),
        failed=len(data_files) - len(landed_files),
        archived=len(archived_files),
        ignored=len(source_files) - len(data_files),
    )
    _write_landing_receipt(warehouse, result)
    if errors:
        raise LandingError(result, errors)
    return result


def _write_landing_receipt(warehouse: Warehouse, result: LandingResult) -> None:
    """Log the file counts and write them to a JSON receipt in the raw folder.

    The new file also triggers any stream watching the raw folder. Spark's file source ignores
    overwritten files and files whose names start with "_" or ".".
    """
    receipt = json.dumps(asdict(result), default=str)
    log.info("Landed %s", receipt)
    path = f"{warehouse.raw_folder}/receipts/{result.run_date}/{uuid4().hex}.json"
    folders.write_text_file(warehouse.spark, path, receipt)


def measure_landed_volume(warehouse: Warehouse) -> DataFrame:
    """Return the `line_count` and `byte_count` of the raw files for each run date."""
    drops = warehouse.drops()
    first_lines_df = drops.files.filter("size > 0").select("run_date", "size")
    remaining_lines_df = drops.later_lines(drops.files).select(
        "run_date", F.lit(0).alias("size")
    )
    return (
        first_lines_df.unionByName(remaining_lines_df)
        .groupBy("run_date")
        .agg(F.count("*").alias("line_count"), F.sum("size").alias("byte_count"))
    )
