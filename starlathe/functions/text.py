"""String cleaning and parsing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required format for each type. Spark's casts alone would also accept padding, "NaN", "1e3" or partial dates.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "decimal": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. Spark's default ``lower`` can depend on the system locale (e.g. the Turkish I)."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def full_name(first_name_col: str, last_name_col: str) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first_name_col, F.lit(" "), last_name_col)


def parse_digits(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Return null for any other input."""
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def hash_key(*cols: Column) -> Column:
    """Build a surrogate key from the hex MD5 of the columns, concatenated as strings.

    This needs no coordination between tasks. The key is null if any input is null.
    """
    return F.md5(F.concat(*(col.cast("string") for col in cols)))


def parse_list(text: Column) -> Column:
    """Parse an array literal such as ``{a,b}`` into an array of strings. Return null if the braces are missing."""
    inner = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(text == "{}", F.array()).when(
        text.startswith("{") & text.endswith("}"), F.split(inner, ",")
    )


def parse_value(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Parse a string as ``data_type``, returning null if invalid. ``pattern`` overrides the type's default regex."""
    value = (
        parse_list(text) if data_type == "array<string>" else text.try_cast(data_type)
    )
    pattern = pattern or _TYPE_PATTERNS.get(data_type.partition("(")[0])
    return F.when(matches(text, pattern), value) if pattern else value
