"""Column expressions used across the pipelines.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent, e.g. 12, -3.5, .5, 1.23E6.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A JSON array that holds only strings, from the first to the last character of the text.
_GAP, _STRING = r"[ \t\r\n]*", r'"(?:[^"\\]++|\\.)*+"'
STRING_ARRAY_PATTERN = rf"(?s)^{_GAP}\[{_GAP}({_STRING}({_GAP},{_GAP}{_STRING})*+{_GAP})?\]{_GAP}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_prefixed_id(col: Column | str, prefix: str) -> Column:
    """``tt0000123`` -> 123 as a 64-bit integer; NULL unless prefix then digits."""
    c = _c(col)
    digits = F.substring(c, len(prefix) + 1, 1 << 30)
    # Digits only: removing every digit must leave nothing (cheaper than a regex).
    only_digits = (F.length(digits) > 0) & (F.translate(digits, "0123456789", "") == "")
    return F.when(c.startswith(prefix) & only_digits, digits.try_cast("bigint"))


def title_id(col: Column | str = "tconst") -> Column:
    return parse_prefixed_id(col, "tt")


def person_id(col: Column | str = "nconst") -> Column:
    return parse_prefixed_id(col, "nm")


def parse_number(col: Column | str) -> Column:
    """Text to double: decimals and exponents parse, any other text is NULL."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def cast_lenient(col: Column | str, dtype: str) -> Column:
    """Cast that yields NULL (never an error) for text such as ``\\N``."""
    return _c(col).try_cast(dtype)


def split_list(col: Column | str, sep: str = ",") -> Column:
    """Delimited text to an array, order kept; NULL stays NULL (no trimming)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.split(c, sep, -1))


def parse_string_array(col: Column | str) -> Column:
    """JSON array text such as ``["A","B, C"]`` to ``array<string>``.

    JSON escapes are decoded; text that is not a valid JSON array of strings gives NULL.
    """
    c = _c(col)
    return F.when(c.rlike(STRING_ARRAY_PATTERN), F.from_json(c, "array<string>", {"mode": "PERMISSIVE"}))


def replace_quotes(col: Column | str) -> Column:
    """Double quotes become single quotes, as the document export requires."""
    return F.replace(_c(col), F.lit('"'), F.lit("'"))


def unwrap(col: Column | str) -> Column:
    """``{value: x}`` wrapper to ``x`` (NULL when the wrapper is missing)."""
    return _c(col).getField("value")


def fill_default(col: Column | str, value) -> Column:
    return F.coalesce(_c(col), F.lit(value))


def null_if_empty(arr: Column) -> Column:
    """An array with no element becomes NULL."""
    return F.when(F.size(arr) > 0, arr)


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def row_to_json(*cols: str) -> Column:
    """Serialise columns as one JSON object, leaving NULL fields out at every depth."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "true"})
