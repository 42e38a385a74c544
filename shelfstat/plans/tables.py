"""The ten typed tables, either loaded on the fly from raw inputs or stored.

Reports take a ``Tables`` object and read ``t.libraries``, ``t.states`` and
so on. ``LoadedTables`` builds each table lazily from the raw inputs (Spark
plans the load and the report as one query and prunes unused columns);
``StoredTables`` reads what a load job stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.plans import loaders as L
from shelfstat.plans.schools import load_schools, resolve_school_lines
from shelfstat.schema import LOADED, MEASURES, TABLE_ORDER
from shelfstat.sources.inputs import Inputs
from shelfstat.sources.sections import DEFAULT_BUCKET_LINES


class Tables:
    """Access to the ten typed tables by attribute name."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def __getattr__(self, name: str) -> DataFrame:
        if name in LOADED:
            return self.table(name)
        raise AttributeError(name)


class LoadedTables(Tables):
    """Typed tables computed from the raw inputs by the loaders.

    ``school_matching`` is ``'exact'`` (headings must equal a lookup name
    after upper-casing) or ``'normalized'`` (letters and digits only).
    ``skip_first_line`` drops line 1 of every school listing file.
    """

    def __init__(
        self,
        inputs: Inputs,
        school_matching: str = "exact",
        skip_first_line: bool = True,
        bucket_lines: int = DEFAULT_BUCKET_LINES,
    ):
        if school_matching not in ("exact", "normalized"):
            raise ValueError("school_matching must be 'exact' or 'normalized'")
        self.inputs = inputs
        self.school_matching = school_matching
        self.skip_first_line = skip_first_line
        self.bucket_lines = bucket_lines
        self._loads: dict[str, L.Load] = {}

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def resolved_school_lines(self) -> DataFrame:
        return resolve_school_lines(
            self.inputs["school_lines"],
            self.inputs["state_names"],
            self.table("states"),
            self.school_matching == "normalized",
            self.skip_first_line,
            self.bucket_lines,
        )

    def load(self, name: str) -> L.Load:
        if name not in self._loads:
            self._loads[name] = self._build(name)
        return self._loads[name]

    def _build(self, name: str) -> L.Load:
        i = self.inputs
        if name == "states":
            return L.load_states(i["states"])
        if name == "counties":
            return L.load_counties(i["counties"])
        if name == "libraries":
            return L.load_libraries(i["libraries"])
        if name == "employee_expenditures":
            return L.load_employee_expenditures(i["employee_expenditure_lines"])
        if name == "schools":
            return load_schools(
                i["school_lines"],
                i["state_names"],
                self.table("states"),
                self.school_matching == "normalized",
                self.skip_first_line,
                self.bucket_lines,
            )
        if name == "databases_counts":
            return L.load_databases_counts(i[name])
        if name in LOADED:
            return L.load_measure(i[name], name)
        raise KeyError(name)

    def table(self, name: str) -> DataFrame:
        return self.load(name).table

    def all_loads(self) -> list[L.Load]:
        return [self.load(n) for n in TABLE_ORDER]


def loaded(spark: SparkSession, input_dir: str, **options) -> LoadedTables:
    """Typed tables loaded on the fly from the raw inputs in ``input_dir``."""
    return LoadedTables(Inputs(spark, input_dir), **options)


def measure_rows(t: Tables, measure: str) -> DataFrame:
    """A measure table to join libraries with.

    Loading leaves the table partitioned by its key, and a join would reuse
    that, which keeps Spark from splitting the task of a key that many
    libraries share. A key computed anew (its bits inverted twice) puts a shuffle
    right under the join.
    """
    key, _ = MEASURES[measure]
    return t.table(measure).withColumn(key, F.bitwise_not(F.bitwise_not(key)))
