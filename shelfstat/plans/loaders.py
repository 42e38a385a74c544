"""Loaders: raw input -> typed table, with the rows kept out and why.

Every loader follows the stored schema's rules instead of aborting on the
first bad row: rows breaking a not-null or length rule are quarantined, exact
repeats collapse to one row, and a key whose rows disagree is quarantined
entirely (there is no way to tell which of its rows is right).

Reasons, in order of precedence: ``unresolved_section``, ``bad_line``,
``null_cell``, ``too_long``, ``out_of_range``, ``not_integer``, ``conflicting_key``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.expr import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    round_whole,
    split_cells,
    trim_control,
)
from shelfstat.operators.relational import CONSISTENT, ROWS, collapse_repeats, evaluate_once
from shelfstat.schema import MAX_LENGTH, MEASURE_KEYS, MEASURES

REASONS = (
    "unresolved_section",
    "bad_line",
    "null_cell",
    "too_long",
    "out_of_range",
    "not_integer",
    "conflicting_key",
)


class Load:
    """Result of loading one table.

    ``table``: the typed rows to store. ``quarantine``: input rows kept out,
    as ``reason`` plus the row as JSON text. ``counts``: ``reason, row_count``
    for the quarantined rows, computed from aggregates without re-joining.
    Each is built on first use, so a report that needs only the table does
    not pay for planning the others.
    """

    def __init__(
        self,
        name: str,
        table: Callable[[], DataFrame],
        quarantine: Callable[[], DataFrame],
        counts: Callable[[], DataFrame],
        groups: Callable[[], DataFrame] | None = None,
        use_groups: Callable[[DataFrame, DataFrame], None] | None = None,
        conflicts: Callable[[], DataFrame] | None = None,
    ):
        self.name = name
        self._make = {"table": table, "quarantine": quarantine, "counts": counts}
        self._built: dict[str, DataFrame] = {}
        self._groups = groups
        self._use_groups = use_groups
        self._conflicts = conflicts

    @property
    def groups(self) -> DataFrame:
        """The per-key aggregate the table, conflicts and counts derive from."""
        if self._groups is None:
            raise AttributeError(f"{self.name} has no per-key aggregate")
        return self._groups()

    @property
    def conflicts(self) -> DataFrame:
        """The keys whose rows differ."""
        if self._conflicts is None:
            raise AttributeError(f"{self.name} has no per-key aggregate")
        return self._conflicts()

    def use_groups(self, groups: DataFrame, conflicts: DataFrame) -> None:
        """Derive everything from ``groups`` (the per-key aggregate) and
        ``conflicts``, already written once, instead of aggregating the input again.

        Conflicting keys are few as a rule. Read from files of their own, Spark
        knows how few, and need not shuffle the input to find their rows."""
        if self._use_groups is None:
            raise AttributeError(f"{self.name} has no per-key aggregate")
        self._use_groups(groups, conflicts)
        self._built.clear()

    def _get(self, part: str) -> DataFrame:
        if part not in self._built:
            self._built[part] = self._make[part]()
        return self._built[part]

    @property
    def table(self) -> DataFrame:
        return self._get("table")

    @property
    def quarantine(self) -> DataFrame:
        return self._get("quarantine")

    @property
    def counts(self) -> DataFrame:
        return self._get("counts")


def _any_null(cols: list[str]) -> Column:
    return F.expr(" OR ".join(f"`{c}` IS NULL" for c in cols))


def any_out_of_range(cols: list[str]) -> Column:
    """True when a number is too large to be stored as a whole number."""
    return reduce(or_, [F.col(c).isNotNull() & round_whole(c).isNull() for c in cols])


def _as_quarantine(df: DataFrame, reason: str) -> DataFrame:
    return df.select(
        F.lit(reason).alias("reason"), F.to_json(F.struct(*df.columns)).alias("row")
    )


def _count(df: DataFrame, reason: str, rows: Column | None = None) -> DataFrame:
    agg = F.count(F.lit(1)) if rows is None else F.sum(rows)
    return df.agg(F.coalesce(agg, F.lit(0)).cast("bigint").alias("row_count")).select(
        F.lit(reason).alias("reason"), "row_count"
    )


def dedupe_or_quarantine(
    name: str,
    rows: DataFrame,
    keys: list[str],
    rules: list[tuple[str, Column]],
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> Load:
    """Apply row rules in order, then collapse repeats and quarantine conflicting keys.

    ``rules`` are ``(reason, predicate)`` pairs; a row failing several counts
    under the first. ``convert`` gives the rows that pass their stored types,
    column names kept, before they are compared.
    """
    reason_col: Column = F.lit(None).cast("string")
    for reason, bad in reversed(rules):
        reason_col = F.when(bad, F.lit(reason)).otherwise(reason_col)
    cache: dict[str, DataFrame] = {}

    def passing(some: DataFrame) -> DataFrame:
        passed = some.withColumn("_reason", reason_col).where(F.col("_reason").isNull()).drop("_reason") if rules else some
        return convert(passed) if convert else passed

    def clean() -> DataFrame:
        if "clean" not in cache:
            cache["clean"] = passing(rows)
        return cache["clean"]

    def groups() -> DataFrame:
        if "groups" not in cache:
            cache["groups"] = collapse_repeats(clean(), keys)
        return cache["groups"]

    def conflicts() -> DataFrame:
        if "conflicts" not in cache:
            cache["conflicts"] = groups().where(~F.col(CONSISTENT)).select(*keys)
        return cache["conflicts"]

    def table() -> DataFrame:
        return groups().where(F.col(CONSISTENT)).select(*rows.columns)

    def quarantine() -> DataFrame:
        # rules and conversion cost more than the join, and few rows are left after it
        conflicting = passing(evaluate_once(rows.join(conflicts(), keys, "left_semi")))
        out = _as_quarantine(conflicting, "conflicting_key")
        if rules:
            rejected = rows.withColumn("_reason", reason_col).where(F.col("_reason").isNotNull())
            out = rejected.select(
                F.col("_reason").alias("reason"), F.to_json(F.struct(*rows.columns)).alias("row")
            ).unionByName(out)
        return out

    def counts() -> DataFrame:
        out = _count(groups().where(~F.col(CONSISTENT)), "conflicting_key", F.col(ROWS))
        if rules:
            rejected = rows.withColumn("_reason", reason_col).where(F.col("_reason").isNotNull())
            out = rejected.groupBy(F.col("_reason").alias("reason")).agg(
                F.count(F.lit(1)).alias("row_count")
            ).unionByName(out)
        return out.where(F.col("row_count") > 0)

    def use_groups(df: DataFrame, conflicting: DataFrame) -> None:
        cache.update(groups=df, conflicts=conflicting)

    def whole_groups() -> DataFrame:
        return collapse_repeats(clean(), keys, whole=True)

    return Load(name, table, quarantine, counts, whole_groups, use_groups, conflicts)


def load_states(raw: DataFrame) -> Load:
    """States: values as given; null, over-long and conflicting rows are quarantined."""
    rows = raw.select("state_code", "state_alpha_code")
    return dedupe_or_quarantine(
        "states",
        rows,
        ["state_code"],
        [
            ("null_cell", _any_null(rows.columns)),
            ("too_long", F.length("state_alpha_code") > MAX_LENGTH),
        ],
    )


def load_counties(raw: DataFrame) -> Load:
    """Counties, keyed by (state_code, county_code); names keep commas, case and spaces."""
    rows = raw.select("state_code", "county_code", "county_population", "county_name")
    return dedupe_or_quarantine(
        "counties",
        rows,
        ["state_code", "county_code"],
        [("null_cell", _any_null(rows.columns))],
    )


def load_measure(raw: DataFrame, name: str, rounded: bool = True) -> Load:
    """One of the measure tables: values rounded to whole numbers (halves away
    from zero) before rows are compared, so rows equal after rounding collapse."""
    key, values = MEASURES[name]
    rows = raw.select(F.col(key).cast("bigint").alias(key), *values)
    rules = [("null_cell", _any_null(rows.columns))]
    if not rounded:
        return dedupe_or_quarantine(name, rows, [key], rules)
    return dedupe_or_quarantine(
        name,
        rows,
        [key],
        [*rules, ("out_of_range", any_out_of_range(values))],
        lambda passed: passed.select(key, *[round_whole(v).alias(v) for v in values]),
    )


def load_staff_members_counts(raw: DataFrame) -> Load:
    """Staff per reporting unit, whole staff: 0.4 gives 0 and 2.5 gives 3."""
    return load_measure(raw, "staff_members_counts")


def load_operating_revenues(raw: DataFrame) -> Load:
    """Operating revenue sources per reporting unit as whole dollars; -1 is kept."""
    return load_measure(raw, "operating_revenues")


def load_capital_revenues(raw: DataFrame) -> Load:
    """Capital revenue sources per reporting unit as whole dollars."""
    return load_measure(raw, "capital_revenues")


def load_collection_expenditures(raw: DataFrame) -> Load:
    """Print, digital and other collection spending as whole dollars."""
    return load_measure(raw, "collection_expenditures")


def load_databases_counts(raw: DataFrame) -> Load:
    """Cooperative agreements and state-licensed databases; values as given."""
    return load_measure(raw, "databases_counts", rounded=False)


LIBRARY_REQUIRED = [
    "library_id",
    "library_name",
    "street_address",
    "city",
    "zipcode",
    "longitude",
    "latitude",
    "state_code",
    "county_code",
]


def library_rules() -> list[tuple[str, Column]]:
    """What keeps a raw library record out, whatever other records there are."""
    return [
        ("null_cell", _any_null(LIBRARY_REQUIRED)),
        ("too_long", F.length("library_id") > MAX_LENGTH),
        ("out_of_range", any_out_of_range(["longitude", "latitude"])),
    ]


def load_libraries(raw: DataFrame) -> Load:
    """Libraries: state and county move ahead of the six measure keys and
    coordinates round to whole degrees; rows are then compared (ids exactly,
    case and spaces counting), so exact repeats load once."""
    return dedupe_or_quarantine(
        "libraries",
        raw.select(*LIBRARY_REQUIRED, *MEASURE_KEYS),
        ["library_id"],
        library_rules(),
        library_rows,
    )


def library_rows(raw: DataFrame) -> DataFrame:
    """Raw library records in stored column order, coordinates rounded to whole degrees."""
    return raw.select(
        *LIBRARY_REQUIRED[:5],
        round_whole("longitude").alias("longitude"),
        round_whole("latitude").alias("latitude"),
        "state_code",
        "county_code",
        *MEASURE_KEYS,
    )


# ---------------------------------------------------------------------------
# Employee expenditures: white-space separated text lines.


def parse_expenditure_lines(lines: DataFrame) -> DataFrame:
    """Parse each line (except line 1 of each file, the header).

    Returns ``source_file, line_no, line, good`` and, for good lines,
    ``employee_expenditure_id, salaries, benefits``. A line is good when its
    trimmed text is a lone integer id (zero pay), or has three or more cells
    whose first three are an integer id and two decimal numbers (later cells
    are ignored). Blank lines, two-cell lines and unparsable cells are bad,
    as are numbers too large for the stored types.
    """
    body = lines.where("line_no != 1").select(
        "source_file", "line_no", "line", split_cells(trim_control("line")).alias("_cells")
    )
    # Written as SQL text, so the whole parse is a handful of expression parses.
    integer = "coalesce(({c} RLIKE '{re}') AND try_cast({c} AS BIGINT) IS NOT NULL, false)"
    decimal = "coalesce(({c} RLIKE '{re}') AND try_cast({c} AS DECIMAL(18,0)) IS NOT NULL, false)"
    first, second, third = "get(_cells, 0)", "get(_cells, 1)", "get(_cells, 2)"
    one = f"(size(_cells) = 1 AND {integer.format(c=first, re=INTEGER_TEXT)})"
    three = (
        f"(size(_cells) >= 3 AND {integer.format(c=first, re=INTEGER_TEXT)}"
        f" AND {decimal.format(c=second, re=DECIMAL_TEXT)} AND {decimal.format(c=third, re=DECIMAL_TEXT)})"
    )
    parsed = body.selectExpr(
        "source_file",
        "line_no",
        "line",
        f"({one} OR {three}) AS good",
        f"CASE WHEN {one} OR {three} THEN CAST({first} AS BIGINT) END AS employee_expenditure_id",
        f"CASE WHEN {three} THEN CAST({second} AS DECIMAL(18,0)) WHEN {one} THEN CAST(0 AS DECIMAL(18,0)) END"
        " AS salaries",
        f"CASE WHEN {three} THEN CAST({third} AS DECIMAL(18,0)) WHEN {one} THEN CAST(0 AS DECIMAL(18,0)) END"
        " AS benefits",
    )
    # Callers filter on ``good``; evaluate the parse once per line first.
    return evaluate_once(parsed)


def employee_expenditure_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines the employee expenditure loader cannot parse, exactly as given."""
    return parse_expenditure_lines(lines).where(~F.col("good")).select(
        "source_file", "line_no", "line"
    )


def load_employee_expenditures(lines: DataFrame, strict: bool = False) -> Load:
    """Salaries and benefits per reporting unit from the text lines.

    Bad lines are kept apart (reason ``bad_line``); an id whose parsed rows
    differ is quarantined. With ``strict`` the table raises on the first bad
    line instead, as a load that must not skip input would.
    """
    parsed = parse_expenditure_lines(lines)
    if strict:
        parsed = parsed.withColumn(
            "good",
            F.when(F.col("good"), F.lit(True)).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit("bad employee expenditure line "),
                        F.col("source_file"),
                        F.lit(":"),
                        F.col("line_no").cast("string"),
                    )
                )
            ),
        )
    rows = parsed.where(F.col("good")).select("employee_expenditure_id", "salaries", "benefits")
    load = dedupe_or_quarantine("employee_expenditures", rows, ["employee_expenditure_id"], [])

    def quarantine() -> DataFrame:
        bad = parsed.where(~F.col("good"))
        return bad.select(
            F.lit("bad_line").alias("reason"),
            F.to_json(F.struct("source_file", "line_no", "line")).alias("row"),
        ).unionByName(load.quarantine)

    def counts() -> DataFrame:
        bad = parsed.where(~F.col("good"))
        return _count(bad, "bad_line").unionByName(load.counts).where(F.col("row_count") > 0)

    return Load(
        "employee_expenditures",
        lambda: load.table,
        quarantine,
        counts,
        lambda: load.groups,
        load.use_groups,
        lambda: load.conflicts,
    )
