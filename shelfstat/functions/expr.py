"""Scalar column expressions used by the loaders and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfstat.schema import WHOLE

# Characters U+0000 to U+0020, which trimming removes at both ends of a line.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# Separators between cells of a white-space separated line: space, tab,
# carriage return, form feed and vertical tab, in runs.
WHITESPACE_RUN = r"[ \t\r\f\x0B]+"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove U+0000..U+0020 at both ends (tabs and control characters too)."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def split_cells(c: Column | str, separator: str = WHITESPACE_RUN) -> Column:
    """Split text into cells on a regex separator; '' gives one empty cell."""
    return F.split(_col(c), separator)


def parse_integer(c: Column | str) -> Column:
    """Optionally signed integer text to bigint; null when it is not one."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def round_whole(c: Column | str) -> Column:
    """Round to a whole ``decimal(18,0)``, halves away from zero (2.5 -> 3, -149.5 -> -150).

    Null when the number has more than 18 digits.
    """
    return _col(c).try_cast(WHOLE)


def int_div(a: str, b: str) -> Column:
    """Integer division of two named integral columns, truncating toward zero.

    Uses Spark's ``div`` operator, which stays exact for bigints (``/`` would
    go through a double). Null when ``b`` is 0.
    """
    return F.when(F.col(b) != 0, F.expr(f"`{a}` div `{b}`"))


def format_two_decimals(c: Column | str) -> Column:
    """Two decimals, halves rounded up, with comma thousands separators ('1,234.50')."""
    return F.format_number(F.round(_col(c), 2), 2)


def normalize_name(c: Column | str) -> Column:
    """Keep only letters and digits, then upper-case (tolerant name matching)."""
    return F.upper(F.regexp_replace(_col(c), r"[^\p{L}\p{N}]", ""))


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash that tells rows of one key apart; a null in one column differs from a null in the next."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])
