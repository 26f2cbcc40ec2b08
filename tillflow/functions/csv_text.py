"""Split CSV text stored in a column into lines and fields.

Spark's CSV reader needs files and ``from_csv`` needs a fixed schema, so text whose schema varies
by row is parsed with two regular expressions instead. Both use possessive quantifiers, so they run in
linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED_FIELD}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_OPTIONAL_BOM = rf"(?:\A{BYTE_ORDER_MARK})?+"
_LINE = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# Matches a line whose last field has an unclosed quote, meaning the record continues on the next line.
UNCLOSED_QUOTE_PATTERN = rf'(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'


def csv_lines(text: str) -> Column:
    """Split CSV text into non-empty lines and strip the byte order mark. A quoted newline doesn't end a line."""
    split_sql = rf"split(replace({text}, '\r\n', '\n'), '\n')"
    needs_regex = (
        f"""contains({text}, '"') OR startswith({text}, '{BYTE_ORDER_MARK}')"""
    )
    return expr(
        f"array_remove(IF({needs_regex}, regexp_extract_all({text}, r'{_OPTIONAL_BOM}{_LINE}', 1), {split_sql}), '')"
    )


def csv_header_line(text: str) -> Column:
    """Return the first line that ``csv_lines`` would produce, or null, without parsing the rest."""
    return expr(
        rf"nullif(regexp_extract({text}, r'\A{_OPTIONAL_BOM}(?:\r?\n)*+{_LINE}', 1), '')"
    )


def csv_fields(line: str) -> Column:
    """Split a line into fields, unquoted but otherwise unchanged."""
    unquoted = rf"""IF(field RLIKE r'\A{_QUOTED_FIELD}\z',
                       replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return expr(
        f"""IF(contains({line}, '"'), transform({_raw_fields_sql(line)}, field -> {unquoted}), split({line}, ','))"""
    )


def csv_field_counts(lines: str) -> Column:
    """Count the fields of each line in an array of lines."""
    field_count = f"""IF(contains(line, '"'), size({_raw_fields_sql("line")}),
                   octet_length(line) - octet_length(replace(line, ',', '')) + 1)"""
    return expr(f"transform({lines}, line -> {field_count})")


def is_well_formed_record(line: str) -> Column:
    """Return whether every field in a line is either properly quoted or free of quotes."""
    field_pattern = rf'(?:{_QUOTED_FIELD}|[^,"]*+)'
    return expr(
        rf"""NOT contains({line}, '"') OR {line} RLIKE r'\A{field_pattern}(?:,{field_pattern})*+\z'"""
    )


def _raw_fields_sql(line: str) -> str:
    return f"regexp_extract_all(concat({line}, ','), r'({_QUOTED_FIELD}|[^,]*+),', 1)"
