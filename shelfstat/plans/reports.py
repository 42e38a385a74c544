"""The library reports, as functions from typed tables to a lazy DataFrame.

Every join is an inner equi-join on a key, so a library whose measure key is
null or points at no loaded row drops out of reports that use that measure,
and several libraries sharing one measure row each get a row. Orders end in
a unique key so results are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.expr import format_two_decimals, int_div
from shelfstat.operators.relational import nearest_value, ordered, top_k
from shelfstat.plans.tables import Tables, measure_rows
from shelfstat.schema import MEASURES, TOTAL

MAX_TARGET = 1e15


def total_of(cols: Sequence[str]) -> Column:
    """Exact sum of whole-number columns as ``decimal(38,0)``."""
    return F.expr("CAST(" + " + ".join(f"CAST(`{c}` AS DECIMAL(38,0))" for c in cols) + " AS DECIMAL(38,0))")


def with_measure(libraries: DataFrame, t: Tables, measure: str) -> DataFrame:
    """Libraries joined (inner) with the measure row their key points at."""
    key, _ = MEASURES[measure]
    return libraries.join(measure_rows(t, measure), key)


def with_total(libraries: DataFrame, t: Tables, measure: str, total: str) -> DataFrame:
    """As :func:`with_measure`, with only the sum of the measure's columns, as ``total``.

    They are added up before the join, so that one number per row is shuffled.
    Four whole numbers of 18 digits, the most a measure has, add up to a ``bigint``.
    """
    key, parts = MEASURES[measure]
    whole = " + ".join(f"CAST(`{c}` AS BIGINT)" for c in parts)
    return libraries.join(measure_rows(t, measure).select(key, F.expr(whole).alias(total)), key)


def geo_states(t: Tables) -> DataFrame:
    """Loaded counties whose state is a loaded state, with the state's code letters."""
    return t.counties.join(t.states, "state_code")


def library_counts_by_county(t: Tables) -> DataFrame:
    """``state_code, county_code, library_count`` from loaded libraries (map-side combined)."""
    return t.libraries.groupBy("state_code", "county_code").agg(
        F.count(F.lit(1)).alias("library_count")
    )


def school_counts_by_state(t: Tables) -> DataFrame:
    return t.schools.groupBy("state_code").agg(F.count(F.lit(1)).alias("schools_count"))


def check_target(n: float) -> float:
    """Refuse NaN, infinities and magnitudes over 1e15 (doubles lose whole units there)."""
    n = float(n)
    if math.isnan(n) or math.isinf(n) or abs(n) > MAX_TARGET:
        raise ValueError(f"n must be a finite number with magnitude at most 1e15, got {n!r}")
    return n


def operating_revenue_totals(t: Tables) -> DataFrame:
    """Libraries with a loaded operating revenue row and the sum of its four sources."""
    return with_total(
        t.libraries.select("library_id", "library_name", "state_code", "operating_revenue_id"),
        t,
        "operating_revenues",
        "_total",
    ).select(
        "library_id", "library_name", "state_code", total_of(["_total"]).alias("total_operating_revenue")
    )


def closest_operating_revenue(t: Tables, n: float) -> DataFrame:
    """The one library whose total operating revenue is nearest to ``n``.

    Equal distance picks the larger total, then the smallest library id; no
    library gives no row. A distributed top-1: no full sort, no collect.
    """
    n = check_target(n)
    best = nearest_value(
        operating_revenue_totals(t), "total_operating_revenue", n, [F.col("library_id").asc()]
    )
    return best.select("library_name", "total_operating_revenue", F.lit(n).alias("n"))


def libraries_by_id(t: Tables, id1: str | None, id2: str | None) -> DataFrame:
    """Libraries whose id equals ``id1`` or ``id2`` exactly (case and spaces count).

    The filter is on the grouping key of the load, so it reaches the Parquet
    scan as a pushed-down ``IN`` filter.
    """
    ids = [i for i in (id1, id2) if i is not None]
    libs = t.libraries
    cond = F.col("library_id").isin(ids) if ids else F.lit(False)
    return libs.where(cond).select("library_id", "library_name")


def libraries_by_id_ignore_case(t: Tables, id1: str | None, id2: str | None) -> DataFrame:
    """As :func:`libraries_by_id`, comparing after removing trailing spaces and lower-casing."""
    # parameters are normalised by the same Spark functions as the ids
    keys = [F.lower(F.rtrim(F.lit(i))) for i in (id1, id2) if i is not None]
    norm = F.lower(F.rtrim(F.col("library_id")))
    cond = norm.isin(*keys) if keys else F.lit(False)
    return t.libraries.where(cond).select("library_id", "library_name")


def avg_databases_in_small_states(t: Tables, max_counties: int = 5) -> DataFrame:
    """Per county of states with fewer than ``max_counties`` loaded counties:
    summed state-licensed databases over the number of libraries with a
    databases row, truncated toward zero."""
    small = (
        t.counties.groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") < max_counties)
        .join(t.states, "state_code", "left_semi")
    )
    counties = t.counties.select("state_code", "county_code").join(small, "state_code", "left_semi")
    libs = t.libraries.select("state_code", "county_code", "databases_count_id").join(
        counties, ["state_code", "county_code"], "left_semi"
    )
    per_county = (
        with_measure(libs, t, "databases_counts")
        .groupBy("state_code", "county_code")
        .agg(
            F.sum("state_licensed_databases").alias("_sum"),
            F.count(F.lit(1)).alias("_libs"),
        )
    )
    avg = "average_state_licensed_databases_per_library_for_county"
    return ordered(
        per_county.withColumn(avg, int_div("_sum", "_libs")),
        [F.col(avg).asc(), F.col("state_code").asc(), F.col("county_code").asc()],
        ["county_code", "state_code", avg],
    )


def _staff_and_pay_rows(t: Tables) -> DataFrame:
    libs = t.libraries.select(
        "library_id", "library_name", "state_code", "staff_members_count_id", "employee_expenditure_id"
    )
    return with_measure(with_measure(libs, t, "staff_members_counts"), t, "employee_expenditures")


def top_average_pay(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` libraries with the highest (salaries + benefits) / (librarians + employees).

    Pay per staff is null when staff is 0 and sorts after every number.
    """
    libs = t.libraries.select("library_id", "library_name", "staff_members_count_id", "employee_expenditure_id")
    staffed = with_total(libs, t, "staff_members_counts", "_staff")
    rows = with_total(staffed, t, "employee_expenditures", "_pay").select(
        "library_id",
        "library_name",
        F.try_divide(
            total_of(["_pay"]).cast("double"),
            total_of(["_staff"]).cast("double"),
        ).alias("_ratio"),
    )
    return top_k(
        rows,
        [F.col("_ratio").desc_nulls_last(), F.col("library_id").asc()],
        k,
        ["library_name", F.col("_ratio").alias("average_pay")],
    )


def state_population(t: Tables) -> DataFrame:
    """``state_code, state_alpha_code, counties, state_population`` per loaded state with counties."""
    return (
        t.counties.groupBy("state_code")
        .agg(
            F.count(F.lit(1)).alias("counties"),
            F.sum("county_population").cast("bigint").alias("state_population"),
        )
        .join(t.states, "state_code")
        .select("state_code", "state_alpha_code", "counties", "state_population")
    )


def schools_with_state_population(t: Tables) -> DataFrame:
    """Each loaded school with the summed county population of its state."""
    pop = state_population(t).select("state_code", "state_alpha_code", "state_population")
    return t.schools.join(pop, "state_code").select(
        "school_name", "state_alpha_code", "state_population"
    )


def top_counties_by_libraries(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` counties with the most libraries, with the school count of their state.

    Libraries are counted per county and schools per state before the join,
    instead of joining every library to every school of its state.
    """
    rows = (
        t.counties.select("state_code", "county_code")
        .join(t.states.select("state_code"), "state_code")
        .join(library_counts_by_county(t), ["state_code", "county_code"])
        .join(school_counts_by_state(t), "state_code")
        .select(
            "county_code",
            "state_code",
            F.col("schools_count").cast("bigint").alias("schools_count"),
            F.col("library_count").cast("bigint").alias("libraries_count"),
        )
    )
    return top_k(
        rows,
        [
            F.col("libraries_count").desc(),
            F.col("schools_count").desc(),
            F.col("state_code").asc(),
            F.col("county_code").asc(),
        ],
        k,
        ["county_code", "state_code", "schools_count", "libraries_count"],
    )


def total_cost_rows(t: Tables) -> DataFrame:
    """Libraries with all four cost rows and ``total_cost``: operating plus capital
    revenue minus salaries, benefits and collection spending. Despite the name
    this is what is left over, a surplus, and it may be negative."""
    libs = t.libraries.select(
        "library_id",
        "library_name",
        "state_code",
        "operating_revenue_id",
        "capital_revenue_id",
        "employee_expenditure_id",
        "collection_expenditure_id",
    )
    for m in ("operating_revenues", "capital_revenues", "employee_expenditures", "collection_expenditures"):
        libs = with_total(libs, t, m, m)
    revenue, spending = ["operating_revenues", "capital_revenues"], ["employee_expenditures", "collection_expenditures"]
    return libs.select(
        "library_id",
        "library_name",
        "state_code",
        (total_of(revenue) - total_of(spending)).cast(TOTAL).alias("total_cost"),
    )


def top_total_cost(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` libraries with the largest total cost (revenue left after spending)."""
    return top_k(
        total_cost_rows(t),
        [F.col("total_cost").desc(), F.col("library_id").asc()],
        k,
        ["library_name", "total_cost"],
    )


def staff_and_pay(t: Tables) -> DataFrame:
    """Staff counts and pay per library, largest staff first."""
    rows = _staff_and_pay_rows(t).select(
        "library_id",
        "library_name",
        "librarians",
        "employees",
        total_of(["librarians", "employees"]).alias("total_staff"),
        "salaries",
        "benefits",
        total_of(["salaries", "benefits"]).alias("total_employee_expenditures"),
    )
    return ordered(
        rows,
        [
            F.col("total_staff").desc(),
            F.col("total_employee_expenditures").desc(),
            F.col("library_id").asc(),
        ],
        [c for c in rows.columns if c != "library_id"],
    )


def _county_library_groups(pairs: DataFrame) -> DataFrame:
    grouped = pairs.groupBy("state_alpha_code", "county_name", "county_population").agg(
        F.sum("_pairs").cast("bigint").alias("library_count")
    )
    return grouped.orderBy(
        F.col("library_count").desc(),
        F.col("state_alpha_code").asc(),
        F.col("county_name").asc(),
        F.col("county_population").asc(),
    )


def library_count_per_county(t: Tables, match_state: bool = False) -> DataFrame:
    """Libraries per (state letters, county name, population).

    By default libraries match counties on county code alone, the report's
    long-standing definition kept for comparability: a county counts the
    libraries of every state that uses its code. ``match_state=True`` joins on state and county code together.
    Libraries are counted per code first, so no library x county pairs are built.
    """
    keys = ["state_code", "county_code"] if match_state else ["county_code"]
    per_key = t.libraries.groupBy(*keys).agg(F.count(F.lit(1)).alias("_pairs"))
    pairs = geo_states(t).join(per_key, keys)
    return _county_library_groups(pairs)


def library_count_per_county_by_state(t: Tables) -> DataFrame:
    """Libraries per county with the corrected join on state and county code."""
    return library_count_per_county(t, match_state=True)


def database_counts(t: Tables) -> DataFrame:
    """Cooperative agreements and state-licensed databases per library, largest total first."""
    rows = with_measure(
        t.libraries.select("library_id", "library_name", "databases_count_id"), t, "databases_counts"
    ).select(
        "library_id",
        "library_name",
        "local_cooperative_agreements",
        "state_licensed_databases",
        (
            F.col("local_cooperative_agreements").cast("bigint")
            + F.col("state_licensed_databases").cast("bigint")
        ).alias("total_databases"),
    )
    return ordered(
        rows,
        [F.col("total_databases").desc(), F.col("library_id").asc()],
        ["library_name", "local_cooperative_agreements", "state_licensed_databases", "total_databases"],
    )


def library_addresses(t: Tables) -> DataFrame:
    """Postal address of each library with state letters, county name and whole-degree coordinates."""
    return (
        t.libraries.join(t.states, "state_code")
        .join(t.counties.select("state_code", "county_code", "county_name"), ["state_code", "county_code"])
        .select(
            "library_name",
            "street_address",
            "city",
            "zipcode",
            "state_alpha_code",
            "county_name",
            "latitude",
            "longitude",
        )
    )


def measure_ranking(t: Tables, measure: str, total_name: str) -> DataFrame:
    """A measure's columns per library and their total, largest total first."""
    key, parts = MEASURES[measure]
    rows = with_measure(t.libraries.select("library_id", "library_name", key), t, measure).select(
        "library_id", "library_name", *parts, total_of(parts).alias(total_name)
    )
    return ordered(
        rows,
        [F.col(total_name).desc(), F.col("library_id").asc()],
        ["library_name", *parts, total_name],
    )


def capital_revenue_ranking(t: Tables) -> DataFrame:
    """Four capital revenue sources per library and their total."""
    return measure_ranking(t, "capital_revenues", "total_capital_revenue")


def operating_revenue_ranking(t: Tables) -> DataFrame:
    """Four operating revenue sources per library and their total."""
    return measure_ranking(t, "operating_revenues", "total_operating_revenue")


def collection_expenditure_ranking(t: Tables) -> DataFrame:
    """Print, digital and other collection spending per library and their total."""
    return measure_ranking(t, "collection_expenditures", "total_collection_expenditures")


def low_librarian_share(t: Tables, threshold: float = 15.0) -> DataFrame:
    """Counties where librarians are on average under ``threshold`` % of library staff.

    The mean is the unweighted mean of 100 * librarians / staff over
    libraries with staff > 0, in decimal arithmetic; filter and order use the
    unrounded mean, the text column shows it with two decimals.
    """
    libs = t.libraries.select("state_code", "county_code", "staff_members_count_id")
    staffed = with_measure(libs, t, "staff_members_counts").where(
        (F.col("librarians") + F.col("employees")) > 0
    )
    # wide enough for any stored number, and the quotient still has 18 decimals; the mean is rounded so that exactly 15 is 15
    staff = (F.col("librarians") + F.col("employees")).cast("decimal(19,0)")
    share = (F.col("librarians") * 100).cast("decimal(20,0)") / staff
    means = (
        staffed.groupBy("state_code", "county_code")
        .agg(F.round(F.avg(share), 12).alias("_mean"))
        .join(geo_states(t).select("state_code", "county_code"), ["state_code", "county_code"], "left_semi")
        .where(F.col("_mean") < F.lit(threshold))
    )
    col = "average_percentage_of_librarians_in_library_staff_for_county"
    return ordered(
        means.withColumn(col, format_two_decimals("_mean")),
        [F.col("_mean").asc(), F.col("state_code").asc(), F.col("county_code").asc()],
        ["county_code", "state_code", col],
    )


def population_per_library(t: Tables, k: int | None = None) -> DataFrame:
    """Residents per library for counties of states that have a school, highest first.

    The ratio is truncated toward zero. ``k`` keeps only the first ``k`` rows.
    Schools are only checked for existence (a semi join), never multiplied in.
    """
    counties = geo_states(t).join(t.schools.select("state_code"), "state_code", "left_semi")
    rows = counties.join(library_counts_by_county(t), ["state_code", "county_code"]).withColumn(
        "county_population_over_library_count", int_div("county_population", "library_count")
    ).withColumn("library_count", F.col("library_count").cast("bigint"))
    order = [
        F.col("county_population_over_library_count").desc(),
        F.col("state_code").asc(),
        F.col("county_code").asc(),
    ]
    cols = ["state_code", "county_population", "library_count", "county_population_over_library_count"]
    if k is None:
        return ordered(rows, order, cols)
    return top_k(rows, order, k, cols)


def population_per_library_top20(t: Tables) -> DataFrame:
    """The twenty counties with the most residents per library."""
    return population_per_library(t, k=20)
