"""The school listing: sections, state lookup, schools and rejects.

The listing is a sectioned text file: a heading line names a state, and the
school lines below it (``code<TAB>name``) belong to that state. Headings are
resolved to state codes through the name -> abbreviation lookup and the
loaded states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.expr import normalize_name, parse_integer
from shelfstat.plans.loaders import Load, dedupe_or_quarantine
from shelfstat.sources.sections import DEFAULT_BUCKET_LINES, tag_sections


def section_of_each_line(
    lines: DataFrame, skip_first_line: bool = True, bucket_lines: int = DEFAULT_BUCKET_LINES
) -> DataFrame:
    """Every kept line with ``is_heading`` and the heading text it falls under."""
    return tag_sections(lines, skip_first_line, bucket_lines).drop("text")


def state_name_lookup(state_names: DataFrame, states: DataFrame, normalized: bool = False) -> DataFrame:
    """Name key -> abbreviation -> state code, as the school loader matches headings.

    Exact mode: the key is the upper-cased name (no trimming); abbreviations
    must equal a loaded ``state_alpha_code`` exactly, trailing spaces included.
    Normalized mode: names and codes are reduced to letters and digits and
    upper-cased on both sides. When several lines share a key the one with the
    largest ``line_no`` wins. ``state_code`` is null when nothing matches.
    """
    key = normalize_name("state_name") if normalized else F.upper("state_name")
    names = state_names.groupBy(key.alias("name_key")).agg(
        F.max_by("abbreviation", "line_no").alias("abbreviation")
    )
    if normalized:
        codes = states.groupBy(normalize_name("state_alpha_code").alias("_abbr")).agg(
            F.min("state_code").alias("state_code")
        )
        joined = names.join(codes, normalize_name(names["abbreviation"]) == codes["_abbr"], "left")
    else:
        codes = states.select(F.col("state_alpha_code").alias("_abbr"), "state_code")
        joined = names.join(codes, names["abbreviation"] == codes["_abbr"], "left")
    return joined.select("name_key", "abbreviation", "state_code")


def resolve_school_lines(
    lines: DataFrame,
    state_names: DataFrame,
    states: DataFrame,
    normalized: bool = False,
    skip_first_line: bool = True,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """School lines with their section, resolved ``state_code`` and parsed cells."""
    tagged = tag_sections(lines, skip_first_line, bucket_lines).where(~F.col("is_heading"))
    lookup = state_name_lookup(state_names, states, normalized).select("name_key", "state_code")
    section_key = normalize_name("section") if normalized else F.col("section")
    cells = F.split("text", "\t")
    joined = tagged.join(lookup, section_key == lookup["name_key"], "left")
    return joined.select(
        "source_file",
        "line_no",
        "section",
        "state_code",
        parse_integer(F.get(cells, 0)).alias("school_code"),
        F.get(cells, 1).alias("school_name"),
    )


def school_rejects(resolved: DataFrame) -> DataFrame:
    """School lines whose section resolves to no state (or has no heading)."""
    return resolved.where(F.col("state_code").isNull()).select(
        "source_file", "line_no", "section", "school_code"
    )


def load_schools_from(resolved: DataFrame) -> Load:
    """Schools from resolved lines: rejects and unparsable codes are kept out,
    exact repeats collapse, and a code with differing rows is quarantined."""
    rows = resolved.select("school_code", "school_name", "state_code", "source_file", "line_no")
    unresolved = F.col("state_code").isNull()
    not_integer = F.col("school_code").isNull()
    reason = F.when(unresolved, "unresolved_section").when(not_integer, "not_integer")
    flagged = rows.withColumn("_reason", reason)
    load = dedupe_or_quarantine(
        "schools",
        flagged.where(F.col("_reason").isNull()).select("school_code", "school_name", "state_code"),
        ["school_code"],
        [],
    )

    def quarantine() -> DataFrame:
        rejected = flagged.where(F.col("_reason").isNotNull())
        return rejected.select(
            F.col("_reason").alias("reason"),
            F.to_json(F.struct("source_file", "line_no", "school_code", "school_name")).alias("row"),
        ).unionByName(load.quarantine)

    def counts() -> DataFrame:
        rejected = flagged.where(F.col("_reason").isNotNull())
        return (
            rejected.groupBy(F.col("_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .unionByName(load.counts)
        )

    return Load("schools", lambda: load.table, quarantine, counts, lambda: load.groups, load.use_groups, lambda: load.conflicts)


def load_schools(
    lines: DataFrame,
    state_names: DataFrame,
    states: DataFrame,
    normalized: bool = False,
    skip_first_line: bool = True,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> Load:
    """Load the school listing; see :func:`resolve_school_lines` for the modes."""
    resolved = resolve_school_lines(
        lines, state_names, states, normalized, skip_first_line, bucket_lines
    )
    return load_schools_from(resolved)
