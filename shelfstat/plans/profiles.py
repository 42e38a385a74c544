"""State, county and library profiles: summaries that combine several tables.

Summaries with many metrics per state or county are written as one union of
per-row contributions followed by one aggregate, rather than one aggregate
and one join per metric: every metric then shares a single shuffle, and each
partial aggregate combines map-side, so a large state costs no more than its
share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.expr import trim_control
from shelfstat.operators.relational import nearest_value, top_k_per_group
from shelfstat.plans.reports import (
    check_target,
    geo_states,
    operating_revenue_totals,
    total_cost_rows,
    total_of,
)
from shelfstat.plans.tables import Tables, measure_rows
from shelfstat.schema import MEASURE_KEYS, MEASURES, TOTAL
from shelfstat.session import stored


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def measure_sums(
    t: Tables, groups: Sequence[str], measures: Sequence[str], values: dict[str, Column]
) -> DataFrame:
    """Per group: ``libraries`` (libraries whose keys of all ``measures`` match
    loaded rows) and the sum of each ``values`` expression over them.

    One chain of inner joins from the libraries' keys to the measure rows,
    then one aggregate that combines map-side. A measure row shared by many
    libraries is counted once per library; a join partition made large by a
    shared key is split by adaptive execution.
    """
    keys = [MEASURES[m][0] for m in measures]
    rows = t.libraries.select(*groups, *keys)
    for m in measures:
        rows = rows.join(measure_rows(t, m), MEASURES[m][0])
    return rows.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("libraries"),
        *[F.sum(expr.cast(TOTAL)).cast(TOTAL).alias(name) for name, expr in values.items()],
    )


def _parts(measure: str) -> tuple[str, ...]:
    return MEASURES[measure][1]


def _total(measure: str) -> Column:
    return total_of(_parts(measure))


def _library_measures(t: Tables, groups: Sequence[str], totals: dict[str, str]) -> DataFrame:
    """Each loaded library's ``groups`` and, per measure in ``totals``, its row total
    (null when its key is null or matches no loaded row)."""
    rows = t.libraries.select(*groups, *[MEASURES[m][0] for m in totals])
    for m, name in totals.items():
        key = MEASURES[m][0]
        rows = rows.join(measure_rows(t, m).select(key, _total(m).alias(name)), key, "left")
    return rows.select(*groups, *totals.values())


def _sum_or_null(name: str) -> Column:
    return F.sum(name).cast(TOTAL).alias(name)


def _count_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)


def state_summary(t: Tables) -> DataFrame:
    """Per loaded state: counties, population, libraries, schools and the summed
    revenue, spending and staff of its libraries (null when none match)."""
    totals = {
        "operating_revenues": "total_operating_revenue",
        "capital_revenues": "total_capital_revenue",
        "collection_expenditures": "total_collection_expenditures",
        "employee_expenditures": "total_employee_expenditures",
        "staff_members_counts": "total_staff",
    }
    none = F.lit(None)
    zero_totals = [none.cast(TOTAL).alias(n) for n in totals.values()]
    parts = [
        t.counties.select(
            "state_code", F.lit(1).alias("counties"), F.col("county_population").cast("bigint").alias("pop"),
            F.lit(0).alias("libraries"), F.lit(0).alias("schools"), *zero_totals,
        ),
        _library_measures(t, ["state_code"], totals).select(
            "state_code", F.lit(0).alias("counties"), none.cast("bigint").alias("pop"),
            F.lit(1).alias("libraries"), F.lit(0).alias("schools"),
            *[F.col(n).cast(TOTAL).alias(n) for n in totals.values()],
        ),
        t.schools.select(
            "state_code", F.lit(0).alias("counties"), none.cast("bigint").alias("pop"),
            F.lit(0).alias("libraries"), F.lit(1).alias("schools"), *zero_totals,
        ),
    ]
    per_state = reduce(lambda a, b: a.unionByName(b), parts).groupBy("state_code").agg(
        _count_or_zero("counties"),
        F.sum("pop").cast("bigint").alias("state_population"),
        _count_or_zero("libraries"),
        _count_or_zero("schools"),
        *[_sum_or_null(n) for n in totals.values()],
    )
    zero = F.lit(0).cast("bigint")
    return t.states.join(per_state, "state_code", "left").select(
        "state_code",
        "state_alpha_code",
        F.coalesce("counties", zero).alias("counties"),
        "state_population",
        F.coalesce("libraries", zero).alias("libraries"),
        F.coalesce("schools", zero).alias("schools"),
        *totals.values(),
    )


def county_summary(t: Tables) -> DataFrame:
    """Per loaded county of a loaded state: libraries and summed operating
    revenue, pay and staff of its libraries (null when none match)."""
    keys = ["state_code", "county_code"]
    totals = {
        "operating_revenues": "total_operating_revenue",
        "employee_expenditures": "total_employee_expenditures",
        "staff_members_counts": "total_staff",
    }
    per_county = _library_measures(t, keys, totals).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("libraries"),
        *[_sum_or_null(n) for n in totals.values()],
    )
    return geo_states(t).join(per_county, keys, "left").select(
        "state_code",
        "county_code",
        "county_name",
        "county_population",
        F.coalesce(F.col("libraries"), F.lit(0).cast("bigint")).alias("libraries"),
        *totals.values(),
    )


def schools_per_state(t: Tables) -> DataFrame:
    """Loaded schools per loaded state, 0 when none."""
    counts = t.schools.groupBy("state_code").agg(F.count(F.lit(1)).alias("schools"))
    return t.states.join(counts, "state_code", "left").select(
        "state_code",
        "state_alpha_code",
        F.coalesce(F.col("schools").cast("bigint"), F.lit(0).cast("bigint")).alias("schools"),
    )


def states_without_schools(t: Tables) -> DataFrame:
    """Loaded states with libraries but no loaded school; school-joined reports drop them."""
    libs = t.libraries.groupBy("state_code").agg(F.count(F.lit(1)).cast("bigint").alias("libraries"))
    return (
        t.states.join(libs, "state_code")
        .join(t.schools.select("state_code"), "state_code", "left_anti")
        .select("state_code", "state_alpha_code", "libraries")
    )


def _shares(t: Tables, measure: str, total_name: str, share_names: Sequence[str]) -> DataFrame:
    parts = _parts(measure)
    values = {total_name: _total(measure), **{f"_{p}": F.col(p) for p in parts}}
    sums = measure_sums(t, ["state_code"], [measure], values).join(
        t.states.select("state_code"), "state_code", "left_semi"
    )
    return sums.select(
        "state_code",
        "libraries",
        total_name,
        *[_ratio(F.col(f"_{p}"), F.col(total_name)).alias(s) for p, s in zip(parts, share_names)],
    )


def revenue_source_shares_by_state(t: Tables) -> DataFrame:
    """Share of each source in the operating revenue of each state's libraries."""
    return _shares(
        t,
        "operating_revenues",
        "total_operating_revenue",
        ["local_share", "state_share", "federal_share", "other_share"],
    )


def digital_collection_share_by_state(t: Tables) -> DataFrame:
    """Share of print, digital and other spending in each state's collection budgets."""
    return _shares(
        t,
        "collection_expenditures",
        "total_collection_expenditures",
        ["print_share", "digital_share", "other_share"],
    )


def _per_county(t: Tables, measure: str, total_name: str) -> DataFrame:
    keys = ["state_code", "county_code"]
    sums = measure_sums(t, keys, [measure], {total_name: _total(measure)})
    return geo_states(t).select(*keys, "county_population").join(sums, keys)


def operating_revenue_per_capita_by_county(t: Tables) -> DataFrame:
    """Operating revenue of each county's libraries per resident."""
    rows = _per_county(t, "operating_revenues", "total_operating_revenue")
    return rows.select(
        "state_code",
        "county_code",
        "county_population",
        "libraries",
        "total_operating_revenue",
        _ratio(F.col("total_operating_revenue"), F.col("county_population")).alias(
            "revenue_per_resident"
        ),
    )


def staff_per_10k_residents_by_county(t: Tables) -> DataFrame:
    """Library staff per ten thousand residents in each county."""
    rows = _per_county(t, "staff_members_counts", "total_staff")
    return rows.select(
        "state_code",
        "county_code",
        "county_population",
        "libraries",
        "total_staff",
        _ratio(F.col("total_staff") * 10000, F.col("county_population")).alias(
            "staff_per_10k_residents"
        ),
    )


def pay_per_staff_by_state(t: Tables) -> DataFrame:
    """Pay per staff member across each state's libraries, weighted by staff."""
    sums = measure_sums(
        t,
        ["state_code"],
        ["staff_members_counts", "employee_expenditures"],
        {"total_pay": _total("employee_expenditures"), "total_staff": _total("staff_members_counts")},
    ).join(t.states.select("state_code"), "state_code", "left_semi")
    return sums.select(
        "state_code",
        "libraries",
        "total_pay",
        "total_staff",
        _ratio(F.col("total_pay"), F.col("total_staff")).alias("pay_per_staff"),
    )


def libraries_per_100k_residents_by_state(t: Tables) -> DataFrame:
    """Libraries per hundred thousand residents, for loaded states with counties."""
    pop = t.counties.groupBy("state_code").agg(
        F.sum("county_population").cast("bigint").alias("state_population")
    )
    libs = t.libraries.groupBy("state_code").agg(F.count(F.lit(1)).alias("libraries"))
    rows = t.states.select("state_code").join(pop, "state_code").join(libs, "state_code", "left")
    n = F.coalesce(F.col("libraries").cast("bigint"), F.lit(0).cast("bigint"))
    return rows.select(
        "state_code",
        n.alias("libraries"),
        "state_population",
        _ratio(n * 100000, F.col("state_population")).alias("libraries_per_100k_residents"),
    )


def top_total_cost_per_state(t: Tables, k: int = 3) -> DataFrame:
    """Within each loaded state, the ``k`` libraries with the largest total cost."""
    rows = total_cost_rows(t).join(t.states.select("state_code"), "state_code", "left_semi")
    ranked = top_k_per_group(
        rows, ["state_code"], [F.col("total_cost").desc(), F.col("library_id").asc()], k, "state_rank"
    )
    return ranked.select("state_code", "state_rank", "library_id", "library_name", "total_cost")


def closest_operating_revenue_per_state(t: Tables, n: float) -> DataFrame:
    """Per loaded state, the library whose operating revenue total is nearest to ``n``."""
    n = check_target(n)
    rows = operating_revenue_totals(t).join(t.states.select("state_code"), "state_code", "left_semi")
    best = nearest_value(
        rows, "total_operating_revenue", n, [F.col("library_id").asc()], groups=["state_code"]
    )
    return best.select(
        "state_code", "library_id", "library_name", "total_operating_revenue", F.lit(n).alias("n")
    )


def deficit_libraries_by_state(t: Tables) -> DataFrame:
    """Per loaded state: libraries with all cost rows, how many run a deficit and its total."""
    rows = total_cost_rows(t).join(t.states.select("state_code"), "state_code", "left_semi")
    neg = F.col("total_cost") < 0
    return rows.groupBy("state_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("libraries"),
        F.count_if(neg).cast("bigint").alias("deficit_libraries"),
        F.coalesce(F.sum(F.when(neg, F.col("total_cost"))), F.lit(0)).cast(TOTAL).alias("deficit_total"),
    )


def counties_without_libraries(t: Tables) -> DataFrame:
    """Loaded counties of loaded states that no loaded library lies in."""
    keys = ["state_code", "county_code"]
    return (
        geo_states(t)
        .join(t.libraries.select(*keys), keys, "left_anti")
        .select("state_code", "county_code", "county_name", "county_population")
    )


def library_profile(t: Tables) -> DataFrame:
    """One wide row per loaded library with its state, county and every measure.

    Outer joins keep every library; values from a missing row are null, and
    ``total_cost`` is null unless all four of its rows match.
    """
    libs = t.libraries
    out = libs.join(t.states, "state_code", "left").join(
        t.counties, ["state_code", "county_code"], "left"
    )
    databases = F.col("local_cooperative_agreements").cast("bigint") + F.col("state_licensed_databases").cast("bigint")
    # sums are taken before the joins, so that fewer columns are shuffled from join to join
    values = {
        "staff_members_counts": ["librarians", "employees"],
        "employee_expenditures": ["salaries", "benefits"],
        "operating_revenues": [_total("operating_revenues").alias("total_operating_revenue")],
        "capital_revenues": [_total("capital_revenues").alias("total_capital_revenue")],
        "collection_expenditures": [_total("collection_expenditures").alias("total_collection_expenditures")],
        "databases_counts": [databases.alias("total_databases")],
    }
    for m in MEASURES:
        key, _ = MEASURES[m]
        out = out.join(measure_rows(t, m).select(key, *values[m]), key, "left").drop(key)
    op, cap, coll = (F.col(f"total_{c}") for c in ("operating_revenue", "capital_revenue", "collection_expenditures"))
    pay = total_of(["salaries", "benefits"])
    return out.select(
        "library_id",
        "library_name",
        "state_code",
        "county_code",
        "state_alpha_code",
        "county_name",
        "county_population",
        "librarians",
        "employees",
        "salaries",
        "benefits",
        "total_operating_revenue",
        "total_capital_revenue",
        "total_collection_expenditures",
        "total_databases",
        (op + cap - pay - coll).cast(TOTAL).alias("total_cost"),
    )


# ---------------------------------------------------------------------------
# Measure key coverage.


def _loaded_ids(t: Tables) -> DataFrame:
    """``table, measure, id``: every loaded measure row's id, tagged with its table and key name."""
    parts = [
        t.table(name).select(
            F.lit(name).alias("table"), F.lit(key).alias("measure"), F.col(key).alias("id")
        )
        for name, (key, _) in MEASURES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _references(t: Tables) -> dict[str, DataFrame]:
    """Per measure table ``id, libraries, loaded``: every id that is loaded or
    referred to (null included), and how many loaded libraries refer to it.

    The libraries' keys are stored once. Each measure is then one aggregate
    over keys and ids together, which combines a key that many libraries share
    before the shuffle. Ids are computed anew (their bits inverted twice), as a union
    of frames partitioned alike would put all six measures in the same tasks.
    """
    keys = stored(t.libraries.select(*MEASURE_KEYS))
    found = {}
    for name, (key, _) in MEASURES.items():
        referred = keys.select(F.col(key).alias("id"), F.lit(1).alias("libraries"))
        rows = t.table(name).select(F.col(key).alias("id"), F.lit(0).alias("libraries"))
        counted = referred.unionByName(rows).groupBy("id").agg(
            F.sum("libraries").alias("libraries"), (F.min("libraries") == 0).alias("loaded")
        )
        found[name] = counted.withColumn("id", F.bitwise_not(F.bitwise_not("id")))
    return found


def libraries_missing_measures(t: Tables) -> DataFrame:
    """Per measure key column: libraries with a null key, an unmatched key, or a match."""
    null, loaded = F.col("id").isNull(), F.col("loaded")
    kinds = {"null_keys": null, "unmatched_keys": ~null & ~loaded, "matched": ~null & loaded}
    counts = [F.coalesce(F.sum(F.when(kind, F.col("libraries"))), F.lit(0)).alias(n) for n, kind in kinds.items()]
    parts = [ids.agg(*counts).select(F.lit(MEASURES[name][0]).alias("measure"), *kinds) for name, ids in _references(t).items()]
    return reduce(DataFrame.unionByName, parts)


def unreferenced_measure_rows(t: Tables) -> DataFrame:
    """Loaded measure rows that no loaded library refers to."""
    parts = [
        ids.where(F.col("loaded") & (F.col("libraries") == 0)).select(F.lit(name).alias("measure"), "id")
        for name, ids in _references(t).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def shared_measure_rows(t: Tables) -> DataFrame:
    """Loaded measure rows referred to by two or more loaded libraries."""
    parts = [
        ids.where(F.col("loaded") & (F.col("libraries") >= 2)).select(F.lit(name).alias("measure"), "id", "libraries")
        for name, ids in _references(t).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def library_id_variants(t: Tables) -> DataFrame:
    """Library ids that differ only by case or surrounding white space."""
    norm = t.libraries.select(
        F.upper(trim_control("library_id")).alias("normalized_id"), "library_id"
    )
    multi = (
        norm.groupBy("normalized_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") >= 2)
        .select("normalized_id")
    )
    return (
        norm.join(multi, "normalized_id", "left_semi")
        .groupBy("normalized_id")
        .agg(F.array_sort(F.collect_list("library_id")).alias("ids"))
        .select("normalized_id", "ids", F.size("ids").cast("bigint").alias("variants"))
    )


def county_code_collisions(t: Tables) -> DataFrame:
    """County codes used in several loaded states, with the library pairs the
    code-only county join counts for each and how many of them match by state."""
    counties = geo_states(t).select("state_code", "county_code")
    by_code = t.libraries.groupBy("county_code").agg(F.count(F.lit(1)).alias("_code_libs"))
    by_county = t.libraries.groupBy("state_code", "county_code").agg(F.count(F.lit(1)).alias("_own"))
    per_county = counties.join(by_code, "county_code", "left").join(
        by_county, ["state_code", "county_code"], "left"
    )
    return (
        per_county.groupBy("county_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("states"),
            F.coalesce(F.sum("_code_libs"), F.lit(0)).cast("bigint").alias("pairs"),
            F.coalesce(F.sum("_own"), F.lit(0)).cast("bigint").alias("matched_pairs"),
        )
        .where(F.col("states") >= 2)
    )


def measure_column_profile(t: Tables) -> DataFrame:
    """Rows, negatives, zeros, minimum, maximum and sum of every loaded measure column."""
    parts = []
    for name, (_, cols) in MEASURES.items():
        df = t.table(name)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            v = F.col(c).cast(TOTAL)
            aggs += [
                F.count_if(v < 0).alias(f"{c}__neg"),
                F.count_if(v == 0).alias(f"{c}__zero"),
                F.min(v).alias(f"{c}__min"),
                F.max(v).alias(f"{c}__max"),
                F.sum(v).cast(TOTAL).alias(f"{c}__sum"),
            ]
        stats = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__neg").cast("bigint").alias("negatives"),
                        F.col(f"{c}__zero").cast("bigint").alias("zeros"),
                        F.col(f"{c}__min").alias("min_value"),
                        F.col(f"{c}__max").alias("max_value"),
                        F.col(f"{c}__sum").alias("sum_value"),
                    )
                    for c in cols
                ]
            )
        )
        parts.append(
            stats.select(F.lit(name).alias("table_name"), F.col("_rows").cast("bigint").alias("row_count"), rows.alias("_r"))
            .select("table_name", "_r.column_name", "row_count", "_r.negatives", "_r.zeros",
                    "_r.min_value", "_r.max_value", "_r.sum_value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Approximate summaries (sketches that merge map-side).


def approx_distinct_library_ids_per_state(raw_libraries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raw library ids per state (HyperLogLog++, relative error ``rsd``)."""
    return raw_libraries.groupBy("state_code").agg(
        F.approx_count_distinct("library_id", rsd).cast("double").alias("distinct_ids_estimate")
    )


def approx_operating_revenue_quantiles_by_state(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of operating revenue totals per loaded state."""
    rows = operating_revenue_totals(t).join(t.states.select("state_code"), "state_code", "left_semi")
    q = F.percentile_approx("total_operating_revenue", [0.25, 0.5, 0.75, 0.9], accuracy)
    return rows.groupBy("state_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("libraries"), q.alias("_q")
    ).select(
        "state_code",
        "libraries",
        *[F.col("_q")[i].cast(TOTAL).alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def county_measure_coverage(t: Tables) -> DataFrame:
    """Per loaded county of a loaded state: its libraries and, for each of the
    six measures, how many of them lack it (key null or matching no loaded row).

    A data-quality view for deciding which county figures can be trusted:
    every library-level report silently drops libraries missing its measure.
    One pass: each library's six keys are checked with left joins to the
    loaded ids, then one aggregate per county.
    """
    keys = ["state_code", "county_code"]
    rows = t.libraries.select(*keys, *MEASURE_KEYS)
    for name, (key, _) in MEASURES.items():
        ids = measure_rows(t, name).select(key, F.lit(True).alias(f"_has_{key}"))
        rows = rows.join(ids, key, "left")
    per_county = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("libraries"),
        *[
            F.count_if(F.col(f"_has_{key}").isNull()).cast("bigint").alias(f"missing_{name}")
            for name, (key, _) in MEASURES.items()
        ],
    )
    return geo_states(t).select(*keys, "county_name").join(per_county, keys)
