"""Tag each line of a sectioned listing with the heading it falls under.

A listing file is a run of lines; a line without a tab (after trimming) is a
heading, and every later line belongs to the nearest heading above it in the
same file. The tagging must not depend on how the lines are split or ordered
in storage, and a single file may be very large, so it is done without ever
putting a whole file on one task:

1. Lines are grouped into buckets of ``bucket_lines`` consecutive line
   numbers per file. A small aggregate gives each bucket its last heading.
2. A window over that small bucket table (one row per bucket) carries the
   last heading of all earlier buckets into each bucket.
3. A window over each bucket (at most ``bucket_lines`` rows) carries headings
   forward inside the bucket; lines before the bucket's first heading take
   the carried heading from step 2.

Only step 3 shuffles the lines, once, on (file, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.expr import trim_control

DEFAULT_BUCKET_LINES = 1 << 20


def tag_sections(
    lines: DataFrame, skip_first_line: bool = True, bucket_lines: int = DEFAULT_BUCKET_LINES
) -> DataFrame:
    """Return ``source_file, line_no, is_heading, section, text`` for every kept line.

    ``text`` is the trimmed line. ``section`` is a heading's own text, or the
    text of the nearest heading with a smaller line number in the same file;
    null when there is none. With ``skip_first_line`` the first line of each
    file is dropped before anything else, as the listing loader does.
    """
    if bucket_lines < 1:
        raise ValueError("bucket_lines must be positive")
    t = lines.select("source_file", "line_no", trim_control("line").alias("text"))
    if skip_first_line:
        t = t.where("line_no != 1")
    t = t.selectExpr(
        "source_file",
        "line_no",
        "text",
        "NOT contains(text, '\\t') AS is_heading",
        f"CAST(floor(line_no / {int(bucket_lines)}) AS BIGINT) AS _bucket",
    )
    # Last heading of each bucket; buckets without one still get a row.
    buckets = t.groupBy("source_file", "_bucket").agg(
        F.expr("max_by(CASE WHEN is_heading THEN text END, CASE WHEN is_heading THEN line_no END) AS _last")
    )
    carried = buckets.selectExpr(
        "source_file",
        "_bucket",
        "last(_last, true) OVER (PARTITION BY source_file ORDER BY _bucket"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _carried",
    )
    inside = t.selectExpr(
        "*",
        "last(CASE WHEN is_heading THEN text END, true) OVER (PARTITION BY source_file, _bucket"
        " ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _inside",
    )
    return inside.join(carried, ["source_file", "_bucket"], "left").selectExpr(
        "source_file", "line_no", "is_heading", "coalesce(_inside, _carried) AS section", "text"
    )
