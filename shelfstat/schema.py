"""Schemas of the raw inputs and of the ten typed tables.

Raw inputs are the files as the loaders receive them (one row per record or
per text line). Typed tables are what loading stores: whole-number money and
staff as ``decimal(18,0)``, keys as ``bigint`` or ``int``.
"""

from __future__ import annotations

from pyspark.sql import types as T

WHOLE = T.DecimalType(18, 0)
TOTAL = T.DecimalType(38, 0)

_s, _i, _l, _d = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINE_FILE = _struct(("source_file", _s), ("line_no", _l), ("line", _s))

RAW: dict[str, T.StructType] = {
    "states": _struct(("state_code", _i), ("state_alpha_code", _s)),
    "state_names": _struct(("line_no", _l), ("abbreviation", _s), ("state_name", _s)),
    "counties": _struct(
        ("state_code", _i), ("county_code", _i), ("county_population", _i), ("county_name", _s)
    ),
    "libraries": _struct(
        ("library_id", _s),
        ("library_name", _s),
        ("street_address", _s),
        ("city", _s),
        ("zipcode", _i),
        ("longitude", _d),
        ("latitude", _d),
        ("staff_members_count_id", _l),
        ("operating_revenue_id", _l),
        ("employee_expenditure_id", _l),
        ("collection_expenditure_id", _l),
        ("capital_revenue_id", _l),
        ("databases_count_id", _l),
        ("state_code", _i),
        ("county_code", _i),
    ),
    "school_lines": LINE_FILE,
    "employee_expenditure_lines": LINE_FILE,
    "staff_members_counts": _struct(
        ("staff_members_count_id", _l), ("librarians", _d), ("employees", _d)
    ),
    "operating_revenues": _struct(
        ("operating_revenue_id", _l),
        ("local_government_operating_revenue", _d),
        ("state_government_operating_revenue", _d),
        ("federal_government_operating_revenue", _d),
        ("other_operating_revenue", _d),
    ),
    "capital_revenues": _struct(
        ("capital_revenue_id", _l),
        ("local_government_capital_revenue", _d),
        ("state_government_capital_revenue", _d),
        ("federal_government_capital_revenue", _d),
        ("other_capital_revenue", _d),
    ),
    "collection_expenditures": _struct(
        ("collection_expenditure_id", _l),
        ("print_collection_expenditures", _d),
        ("digital_collection_expenditures", _d),
        ("other_collection_expenditures", _d),
    ),
    "databases_counts": _struct(
        ("databases_count_id", _l),
        ("local_cooperative_agreements", _i),
        ("state_licensed_databases", _i),
    ),
}

# The six measure tables: loaded name -> (key column, value columns).
MEASURES: dict[str, tuple[str, tuple[str, ...]]] = {
    "staff_members_counts": ("staff_members_count_id", ("librarians", "employees")),
    "operating_revenues": (
        "operating_revenue_id",
        (
            "local_government_operating_revenue",
            "state_government_operating_revenue",
            "federal_government_operating_revenue",
            "other_operating_revenue",
        ),
    ),
    "employee_expenditures": ("employee_expenditure_id", ("salaries", "benefits")),
    "collection_expenditures": (
        "collection_expenditure_id",
        (
            "print_collection_expenditures",
            "digital_collection_expenditures",
            "other_collection_expenditures",
        ),
    ),
    "capital_revenues": (
        "capital_revenue_id",
        (
            "local_government_capital_revenue",
            "state_government_capital_revenue",
            "federal_government_capital_revenue",
            "other_capital_revenue",
        ),
    ),
    "databases_counts": (
        "databases_count_id",
        ("local_cooperative_agreements", "state_licensed_databases"),
    ),
}

MEASURE_KEYS: tuple[str, ...] = tuple(key for key, _ in MEASURES.values())

LOADED: dict[str, T.StructType] = {
    "states": _struct(("state_code", _i), ("state_alpha_code", _s)),
    "schools": _struct(("school_code", _l), ("school_name", _s), ("state_code", _i)),
    "counties": RAW["counties"],
    "staff_members_counts": _struct(
        ("staff_members_count_id", _l), ("librarians", WHOLE), ("employees", WHOLE)
    ),
    "operating_revenues": _struct(
        ("operating_revenue_id", _l),
        *[(c, WHOLE) for c in MEASURES["operating_revenues"][1]],
    ),
    "employee_expenditures": _struct(
        ("employee_expenditure_id", _l), ("salaries", WHOLE), ("benefits", WHOLE)
    ),
    "collection_expenditures": _struct(
        ("collection_expenditure_id", _l),
        *[(c, WHOLE) for c in MEASURES["collection_expenditures"][1]],
    ),
    "capital_revenues": _struct(
        ("capital_revenue_id", _l),
        *[(c, WHOLE) for c in MEASURES["capital_revenues"][1]],
    ),
    "databases_counts": RAW["databases_counts"],
    "libraries": _struct(
        ("library_id", _s),
        ("library_name", _s),
        ("street_address", _s),
        ("city", _s),
        ("zipcode", _i),
        ("longitude", WHOLE),
        ("latitude", WHOLE),
        ("state_code", _i),
        ("county_code", _i),
        *[(k, _l) for k in MEASURE_KEYS],
    ),
}

# Primary keys of the typed tables.
KEYS: dict[str, tuple[str, ...]] = {
    "states": ("state_code",),
    "schools": ("school_code",),
    "counties": ("state_code", "county_code"),
    "libraries": ("library_id",),
    **{name: (key,) for name, (key, _) in MEASURES.items()},
}

# Load order: parents before children.
TABLE_ORDER: tuple[str, ...] = (
    "states",
    "schools",
    "counties",
    "operating_revenues",
    "capital_revenues",
    "collection_expenditures",
    "employee_expenditures",
    "staff_members_counts",
    "databases_counts",
    "libraries",
)

# Raw input each typed table is loaded from.
SOURCE_OF: dict[str, str] = {
    "states": "states",
    "schools": "school_lines",
    "counties": "counties",
    "libraries": "libraries",
    "employee_expenditures": "employee_expenditure_lines",
    "staff_members_counts": "staff_members_counts",
    "operating_revenues": "operating_revenues",
    "capital_revenues": "capital_revenues",
    "collection_expenditures": "collection_expenditures",
    "databases_counts": "databases_counts",
}

INPUTS: tuple[str, ...] = tuple(RAW)

# Strings the stored schema limits to 100 characters.
LENGTH_LIMITED: dict[str, tuple[str, ...]] = {
    "states": ("state_alpha_code",),
    "libraries": ("library_id",),
}
MAX_LENGTH = 100
