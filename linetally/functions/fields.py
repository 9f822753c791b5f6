"""Parsing of comma-separated record lines as Spark column expressions.

The reports split lines at every comma: no quoting, escapes or trimming, and trailing
empty fields are kept. A quoted name holding a comma therefore shifts the later
fields; that is the intended reading of their files. Jobs that need the later fields
of such lines split them with ``split_quoted_fields`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header markers: field 0 of a poll-station file, field 1 of a tax-return file.
POLL_HEADER = "Code for district"
TAX_HEADER = "STATE"

# A signed integer: optional minus, then ASCII digits.
INTEGER = r"^-?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction or a fraction
# alone, and an optional exponent such as E+03.
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

HEADER, OK, BAD = "header", "ok", "bad"


def split_fields(line: Column | str) -> Column:
    """All comma-separated fields of a line, trailing empty ones included."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


# A comma and the field after it: plain text and quoted parts, the last of which may lack its closing quote.
QUOTED_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def split_quoted_fields(line: Column | str) -> Column:
    """Fields of a line in which commas inside double quotes don't separate; the quotes stay."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(QUOTED_FIELD), F.lit(1))


def parse_count(text: Column) -> Column:
    """A 64-bit number from digits within surrounding spaces, else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), or null when the line is shorter."""
    return F.get(fields, index)


def parse_long(text: Column) -> Column:
    """A 64-bit integer from optional minus and digits within surrounding spaces, else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER), t.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """A 32-bit integer from optional minus and digits within surrounding spaces, else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER), t.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """A finite double from a decimal number within surrounding spaces, else null."""
    t = F.trim(text)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def poll_status(fields: Column) -> Column:
    """header, ok or bad for a split poll-station line under the voter report's rules."""
    return (
        F.when(field(fields, 0) == POLL_HEADER, F.lit(HEADER))
        .when((F.size(fields) >= 4) & parse_long(field(fields, 3)).isNotNull(), F.lit(OK))
        .otherwise(F.lit(BAD))
    )


def tax_status(fields: Column) -> Column:
    """header, ok or bad for a split tax-return line under the tax report's rules."""
    ok = (
        (F.size(fields) >= 5)
        & parse_int(field(fields, 3)).isNotNull()
        & parse_decimal(field(fields, 4)).isNotNull()
    )
    return (
        F.when(F.coalesce(field(fields, 1) == TAX_HEADER, F.lit(False)), F.lit(HEADER))
        .when(ok, F.lit(OK))
        .otherwise(F.lit(BAD))
    )
