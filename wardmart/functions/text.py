"""Whitespace and case normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the four ASCII separators.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The lookbehind keeps matching linear on long runs of internal whitespace.
_SURROUNDING_WHITESPACE = (
    rf"\A{_WHITESPACE}++|{_WHITESPACE}(?<!{_WHITESPACE}{{2}}){_WHITESPACE}*+\z"
)
_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(field: str) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes only spaces.

    Nearly all values start and end with a visible ASCII character, and checking for that is
    several times cheaper than running the regex.
    """
    last_byte = f"substring(binary({field}), -1, 1)"
    is_trimmed = f"{field} >= '!' AND {field} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    stripped = f"regexp_replace({field}, r'{_SURROUNDING_WHITESPACE}', '')"
    return F.expr(f"IF({is_trimmed}, {field}, {stripped})")


def clean_text(field: str, default: str = "") -> Column:
    """Strip whitespace and replace nulls with `default`. Empty strings stay empty."""
    return F.coalesce(strip(field), F.lit(default))


def capitalize(text: Column) -> Column:
    """Capitalize the first character and lowercase the rest."""
    first_char = F.substring(text, 1, 1)
    # Lowercase the whole string because case mapping can depend on adjacent characters.
    rest = F.substr(F.lower(text), F.length(F.lower(first_char)) + 1)
    return F.concat(F.initcap(first_char), rest)


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: "d'vel 3rd ICU" becomes "D'Vel 3Rd Icu".

    `initcap` treats only spaces as word boundaries. Unless the text contains only letters and
    spaces, a temporary space is inserted before each run and removed afterwards.
    """
    spaced = F.regexp_replace(text, f"{_CASED_LETTER}+", " $0")
    # U+02BC is the only uncased character that can start a capitalized letter (that of U+0149).
    title_cased = F.regexp_replace(
        F.initcap(spaced), rf" (?=\x{{02BC}}?{_CASED_LETTER})", ""
    )
    return F.when(text.rlike(r"\A[\p{LC} ]*+\z"), F.initcap(text)).otherwise(
        title_cased
    )


def isin_ignore_case(field: str, *words: str) -> Column:
    """Check whether the unstripped field is one of the ASCII words, ignoring case; false if null."""
    return F.col(field).rlike(rf"(?i)\A(?:{'|'.join(words)})\z").eqNullSafe(True)
