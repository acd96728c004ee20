"""Read CSV and JSON files into raw string records with a declared schema."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.entities import ENTITIES, Entity
from wardmart.functions.records import (
    strip_carriage_return,
    parse_json_objects,
    split_csv,
    strip_json_whitespace,
)
from wardmart.ingest.validation import DropSource
from wardmart.operators.projection import evaluate_once, union_all
from wardmart.sources.drop_folder import DropFolder
from wardmart.sources.json_arrays import SPLIT_BYTES, read_json_splits
from wardmart.sources.scratch import materialize

FILE_COLUMNS = ("run_date", "file_path", "entity")
# Marks fields that are absent from a continuation fragment of a JSON record spanning splits.
_ABSENT_SENTINEL = uuid4().hex


def _get_field_names(entities: Sequence[Entity]) -> list[str]:
    return list(dict.fromkeys(name for entity in entities for name in entity.fields))


def _build_field_expressions(
    entities: Sequence[Entity], value: Callable[[Entity, str], str]
) -> list[str]:
    """Build one SQL expression per field: `value` if the row's entity has the field, else null."""
    return [
        "CASE entity "
        + " ".join(
            f"WHEN '{e.name}' THEN {value(e, name)}"
            for e in entities
            if name in e.fields
        )
        + f" END AS {name}"
        for name in _get_field_names(entities)
    ]


def _filter_files(
    files: DataFrame, extension: str, entities: Sequence[Entity]
) -> DataFrame:
    matches_entity = F.col("entity").isin([entity.name for entity in entities])
    return files.filter(matches_entity & F.col("file_path").endswith(extension))


def read_csv_lines(
    drops: DropSource, files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Read each data `line` of the classified CSV `files`, skipping headers and empty lines."""
    lines = drops.later_lines(_filter_files(files, ".csv", entities))
    non_empty_lines = lines.filter(~F.col("line").isin("", "\r"))
    return non_empty_lines.withColumn("line", strip_carriage_return(F.col("line")))


def read_csv_records(
    drops: DropSource, files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Parse the CSV files among the classified `files` into records with the fields of `entities`.

    Columns are mapped by position, not by header. Missing values become empty strings and extra
    values are ignored.
    """
    parsed = evaluate_once(
        read_csv_lines(drops, files, entities), fields=split_csv(F.col("line"))
    )
    field_exprs = _build_field_expressions(
        entities, lambda e, name: f"coalesce(get(fields, {e.fields.index(name)}), '')"
    )
    return parsed.selectExpr(*FILE_COLUMNS, *field_exprs)


def read_json_records(
    drops: DropFolder,
    files: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Parse the JSON files among the classified `files` into records with the fields of `entities`.

    A .jsonl line must contain one object; a .json file must contain one object or an array of
    objects. Any other line or file yields one null row flagged `corrupt`, unless it is blank.
    """
    fields = _get_field_names(entities)
    parsed = union_all(
        [
            _read_json_lines(drops, _filter_files(files, ".jsonl", entities), fields),
            _read_json_documents(
                _filter_files(files, ".json", entities), fields, split_bytes
            ),
        ]
    )
    field_exprs = _build_field_expressions(entities, lambda _, name: f"record.{name}")
    return parsed.selectExpr(*FILE_COLUMNS, "record IS NULL AS corrupt", *field_exprs)


def read_all_records(drops: DropFolder, files: DataFrame, entity: Entity) -> DataFrame:
    """Union an entity's CSV and JSON records. Only JSON records can be flagged `corrupt`."""
    csv_records = read_csv_records(drops, files, [entity]).withColumn(
        "corrupt", F.lit(False)
    )
    if all(
        _filter_files(files, extension, [entity]).isEmpty()
        for extension in (".json", ".jsonl")
    ):
        return csv_records
    return csv_records.unionByName(read_json_records(drops, files, [entity]))


def _read_json_lines(
    drops: DropFolder, files: DataFrame, fields: list[str]
) -> DataFrame:
    lines = union_all([drops.first_lines(files), drops.later_lines(files)])
    non_blank_lines = lines.filter(F.col("line").rlike(r"[^ \t\r]"))
    return evaluate_once(
        non_blank_lines, objects=parse_json_objects(F.col("line"), fields)
    ).selectExpr(*FILE_COLUMNS, "IF(size(objects) = 1, objects[0], NULL) AS record")


def _read_json_documents(
    files: DataFrame, fields: list[str], split_bytes: int
) -> DataFrame:
    unwrapped_text = strip_json_whitespace(
        F.expr("IF(is_array, substr(text, 2, length(text) - 2), text)")
    )
    splits = (
        read_json_splits(
            files,
            split_bytes,
            ",".join(f'"{name}":"{_ABSENT_SENTINEL}"' for name in fields),
        )
        .withColumn("text", strip_json_whitespace(F.col("text")))
        .withColumn("is_array", F.expr("startswith(text, '[') AND endswith(text, ']')"))
    )
    splits_to_parse = evaluate_once(splits, inside=unwrapped_text).filter(
        "inside IS DISTINCT FROM '' OR is_cut"
    )
    records = evaluate_once(
        splits_to_parse, objects=parse_json_objects(F.col("inside"), fields)
    ).selectExpr(
        *FILE_COLUMNS,
        *("offset", "continued", "unfinished", "size(objects) - 1 AS last_place"),
        "posexplode_outer(IF(is_array OR size(objects) = 1, objects, NULL)) AS (place, record)",
    )
    if files.filter(F.col("size") > split_bytes).isEmpty():
        return records
    fragment_key = "coalesce(IF(place = 0, continued, NULL), IF(place = last_place, unfinished, NULL))"
    records = materialize(records.withColumn("part_of", F.expr(fragment_key)))
    # Keep the last value of a duplicate key, even across fragments of a record.
    last_values = [
        F.max_by(
            f"record.{name}",
            F.expr(f"IF(record.{name} <=> '{_ABSENT_SENTINEL}', NULL, offset)"),
        )
        for name in fields
    ]
    reassembled = (
        records.filter("part_of IS NOT NULL")
        .groupBy(*FILE_COLUMNS, "part_of")
        .agg(
            F.struct(*(v.alias(name) for v, name in zip(last_values, fields))).alias(
                "record"
            )
        )
    )
    complete_records = union_all([records.filter("part_of IS NULL"), reassembled])
    # A single malformed split marks the entire file as corrupt.
    corrupt_files = materialize(
        records.filter("record IS NULL").select(*FILE_COLUMNS).distinct()
    )
    return union_all(
        [
            complete_records.join(corrupt_files, list(FILE_COLUMNS), "anti"),
            corrupt_files,
        ]
    )
