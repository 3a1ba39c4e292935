"""Keyed text lines as typed on a console producer: ``key,value``.

The key ends at the first separator; the value keeps any later separators
(a JSON value has commas of its own).  Keys are kept exactly, spaces
included, and may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_SCHEMA = "id INT, temperature INT"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_keyed(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Add ``record_key``, ``value`` and ``error`` (NO_SEPARATOR when the line has none)."""
    line = F.col(line_col)
    pos = F.instr(line, sep)
    has_sep = pos > 0
    return lines.select(
        "*",
        F.when(has_sep, line.substr(F.lit(1), pos - 1)).alias("record_key"),
        F.when(has_sep, line.substr(pos + len(sep), F.length(line))).alias("value"),
        F.when(~has_sep, F.lit("NO_SEPARATOR")).alias("error"),
    )


def json_object(value: Column, schema: str) -> Column:
    """The fields of a text that is exactly one valid JSON object, else null.

    A field is read only when it holds the declared type: quoted numbers, decimals and
    missing fields give null.
    """
    # A parser stops where the first value ends.  Within a list only "]" or "," may follow the object, within another
    # object only "}" or ",", so a text that is the only element of both has nothing after it.
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "map<string,string>", STRICT_JSON)
    return F.when((F.size(listed) == 1) & listed[0].isNotNull() & (F.size(nested) == 1), F.from_json(value, schema))


def parse_reading(value: str = "value") -> list:
    """``id`` and ``temperature`` from a JSON object value (see :func:`json_object`)."""
    parsed = json_object(F.col(value), READING_SCHEMA)
    return [parsed.getField(f).alias(f) for f in ("id", "temperature")]
