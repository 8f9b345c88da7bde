"""Split CSV lines into cells and cast them with strict type validation.

Spark's CSV reader is too lenient for billing data in some ways (it parses ``NaN`` as a float and
an empty cell as null) and too strict in others (it rejects extra columns), and it can't report
which cell is invalid.

These functions accept and return SQL strings. Parsing a line takes hundreds of expressions, and
as SQL they reach the JVM in a single Py4J call instead of several calls each.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    StringType,
    TimestampType,
)

from cabflow.functions.times import LOCAL_ZONE

_TIMESTAMP_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"

# Required cell format for each type.
_TYPE_PATTERNS = {
    IntegerType(): r" *+[+-]?\d++ *+",
    FloatType(): r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+",
    TimestampType(): _TIMESTAMP_PATTERN,
}

# Unquoted cells for which a cast is as strict as the patterns above. The range is "-./" and digits.
_PLAIN_CELL_PATTERNS = {
    IntegerType(): r"[\--9]*",
    FloatType(): r"[\--9]*",
    TimestampType(): _TIMESTAMP_PATTERN,
    StringType(): r'[^,"]*',
}

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_COMMA_AND_CELL = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_CELL = rf'(?s)^"({_INSIDE_QUOTES})"?(.*)'


def split_cells(line: str) -> str:
    """Split a line into cells and unquote them. An unclosed quote extends to the end of the line."""
    quoted_text, suffix = (
        f"regexp_extract(raw, r'{_QUOTED_CELL}', {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(raw, '"'), replace({quoted_text}, '""', '"') || {suffix}, raw)"""
    raw_cells = f"regexp_extract_all(',' || {line}, r'{_COMMA_AND_CELL}', 1)"
    quote_aware_split = f"transform({raw_cells}, raw -> {unquoted})"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def validate_cells(line: str, types: Sequence[DataType]) -> str:
    """Split a line into cells, nulling any non-blank cell that doesn't match its type's format.

    Nearly all lines take the fast path, where a single regex match replaces the per-cell checks.
    """
    fast_path_pattern = ",".join(_PLAIN_CELL_PATTERNS[data_type] for data_type in types)
    when_clauses = " ".join(
        rf"WHEN {index} THEN if(cell RLIKE r'^(?:{_TYPE_PATTERNS[data_type]}| *+)\z', cell, NULL)"
        for index, data_type in enumerate(types)
        if data_type in _TYPE_PATTERNS
    )
    validated_cells = f"transform({split_cells(line)}, (cell, place) -> CASE place {when_clauses} ELSE cell END)"
    return rf"if({line} RLIKE r'^{fast_path_pattern}(?:,|\z)', split({line}, ','), {validated_cells})"


def cast_cell(cell: str, data_type: DataType) -> str:
    """Cast a validated cell to ``data_type``, parsing timestamps as local time.

    Blank or out-of-range cells become null. Strings are returned unchanged.
    """
    if data_type == StringType():
        return cell
    if data_type == TimestampType():
        return f"try_cast({cell} || '{LOCAL_ZONE}' AS timestamp_ltz)"
    number = f"try_cast({cell} AS {data_type.simpleString()})"
    if data_type == FloatType():
        return f"if(abs({number}) < float('inf'), {number}, NULL)"
    return number
