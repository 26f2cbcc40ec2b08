"""Parse and compare scalar values. Malformed input returns null instead of raising an error."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull

# Strings that represent a missing value in an export; they must match exactly.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_INTEGER_PATTERN = r"\A *+[+-]?\d++(?:\.0++)? *+\z"
_AMOUNT_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Fast path: nearly all numbers match these patterns and can be cast directly.
_SIMPLE_INTEGER_PATTERN = r"\A\d++\z"
_SIMPLE_AMOUNT_PATTERN = r"\A\d{1,15}+\.\d++\z"


def null_if_missing(text: str) -> Column:
    """Replace missing-value markers with null."""
    return expr(f"CASE WHEN {is_present_sql(text)} THEN {text} END")


def is_present_sql(text: str) -> str:
    """Return a SQL predicate that is true if the text is neither null nor a missing-value marker."""
    return f"{text} NOT IN ({_MISSING_MARKERS_SQL})"


def is_missing(text: str) -> Column:
    """Return whether the text is null or a missing-value marker. The result is never null."""
    return isnull(null_if_missing(text))


def read_integer(text: str) -> Column:
    """Parse a 64-bit integer: ``7``, `` 07`` and ``7.0`` return 7, while ``1.5`` and ``1e3`` return null."""
    return expr(
        f"""try_cast(CASE WHEN {text} RLIKE r'{_SIMPLE_INTEGER_PATTERN}' THEN {text}
                          WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN substring_index({text}, '.', 1) END AS BIGINT)"""
    )


def read_amount(text: str) -> Column:
    """Parse a finite double: ``12,50``, ``49.9d`` and ``inf`` return null."""
    is_finite = f"abs(try_cast({text} AS DOUBLE)) < double('infinity')"
    is_valid = f"{text} RLIKE r'{_SIMPLE_AMOUNT_PATTERN}' OR {text} RLIKE r'{_AMOUNT_PATTERN}' AND {is_finite}"
    return expr(f"CASE WHEN {is_valid} THEN try_cast({text} AS DOUBLE) END")


def parse_number(text: str, data_type: str) -> Column:
    """Parse the text as an integer if ``data_type`` is ``bigint``, otherwise as an amount."""
    return read_integer(text) if data_type == "bigint" else read_amount(text)


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(finite_or_null_sql(number))


def finite_or_null_sql(number: str) -> str:
    """Return ``finite_or_null`` as a SQL string. Spark sorts NaN above infinity, so one comparison excludes both."""
    return f"CASE WHEN abs({number}) < double('infinity') THEN {number} END"


def has_multiple_values_sql(
    column: str, compared_as: Callable[[str], str] = str
) -> str:
    """Return a SQL aggregate that is true if the column has multiple distinct values, counting null as a value.

    Unlike a distinct count, this uses map-side aggregation and needs no second shuffle. ``compared_as`` may reduce
    precision but must preserve order, because it is applied only to the minimum and maximum.
    """
    min_max_differ = (
        f"{compared_as(f'min({column})')} != {compared_as(f'max({column})')}"
    )
    return f"(count({column}) > 0 AND (count({column}) < count(*) OR {min_max_differ}))"


def matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of the labels whose SQL condition is true, in the order given."""
    label_exprs = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return expr(f"array_compact(array({label_exprs}))")


def nulls_last_sql(*columns: str) -> str:
    """Return SQL struct fields that hold the columns and sort by them in ascending order with nulls last."""
    return ", ".join(f"{column} IS NULL AS no_{column}, {column}" for column in columns)
