"""Parsing of CSV lines and JSON strings into fields."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = f',((?:"{_QUOTED_TEXT}"?)?+[^,]*+)'
_QUOTED_AND_REST = f'(?s)"({_QUOTED_TEXT})"?(.*)'
_SIMPLE_FIELD = '(?:"[^",]*+"|[^",]*+)'
_SIMPLY_QUOTED_LINE = rf"\A{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z"

_JSON_WHITESPACE = " \t\n\r"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid4().hex
# Spark would parse -0 as 0. These patterns find the next -0 value outside string literals.
_NEGATIVE_ZERO = r":[ \t\n\r]*+-0(?=[ \t\n\r]*+[,}])"
_UP_TO_NEGATIVE_ZERO = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|(?!{_NEGATIVE_ZERO}):)*+){_NEGATIVE_ZERO}'
)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_csv(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving whitespace.

    A double quote starts quoting only at the start of a field. Within quotes, commas are literal
    and a doubled quote is an escaped quote. An unclosed quote extends to the end of the line, and
    text after a closing quote is appended to the field. Spark's `from_csv` has no mode that
    handles malformed quoting this way.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        # If no field has embedded commas or quotes, dropping the quotes is several times faster.
        .when(
            line.rlike(_SIMPLY_QUOTED_LINE), F.split(F.replace(line, F.lit('"')), ",")
        ).otherwise(F.transform(fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_AND_REST, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_AND_REST, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def strip_json_whitespace(text: Column) -> Column:
    """Remove leading and trailing JSON whitespace (space, tab, LF and CR)."""
    return F.btrim(text, F.lit(_JSON_WHITESPACE))


def parse_json_objects(text: Column, fields: Sequence[str]) -> Column:
    """Parse comma-separated strict JSON objects into an array of structs with string fields.

    Malformed input yields null. Because `from_json` ignores anything after the first value, a
    sentinel is appended as the last element, and parsing succeeds only if the parser reaches it.
    """
    struct_fields = ", ".join(f"{field}: string" for field in fields)
    quoted = F.regexp_replace(text, _UP_TO_NEGATIVE_ZERO, '$1:"-0"')
    text = F.when(text.rlike(_NEGATIVE_ZERO), quoted).otherwise(text)
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(f',{{"{fields[0]}":"{_END_SENTINEL}"}}]')
    )
    parsed = F.from_json(with_sentinel, f"array<struct<{struct_fields}>>", _STRICT_JSON)

    def remove_sentinel(objects: Column) -> Column:
        has_sentinel = F.try_element_at(objects, F.lit(-1))[fields[0]] == _END_SENTINEL
        all_non_null = F.forall(objects, lambda item: item.isNotNull())
        return F.when(
            has_sentinel & all_non_null, F.slice(objects, 1, F.size(objects) - 1)
        )

    return F.transform(F.array(parsed), remove_sentinel)[0]
