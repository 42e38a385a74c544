"""Column expressions built from Spark's own functions (no UDFs)."""

from shelfstat.functions.expr import (
    format_two_decimals,
    int_div,
    normalize_name,
    parse_integer,
    round_whole,
    split_cells,
    trim_control,
)
