"""Raw inputs: one Parquet table per input file, read with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.schema import RAW


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw input ``name`` from ``folder`` with its declared schema (no inference)."""
    return spark.read.schema(RAW[name]).parquet(input_path(folder, name))


class Inputs:
    """The eleven raw inputs of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW:
            raise KeyError(f"unknown input {name!r}")
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.folder, name)
        return self._cache[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Inputs":
        """Inputs given as DataFrames (tests, streams, other sources)."""
        obj = cls(spark, "")
        obj._cache.update(frames)
        return obj


#: Inputs that are released again, in files named ``later_`` and the input's name.
LATER = (
    "school_lines",
    "employee_expenditure_lines",
    "staff_members_counts",
    "operating_revenues",
    "collection_expenditures",
)


def later_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The inputs of ``folder`` with those that have a later release taken from it."""
    later = {name: spark.read.schema(RAW[name]).parquet(input_path(folder, f"later_{name}")) for name in LATER}
    unchanged = Inputs(spark, folder)
    return Inputs.from_frames(spark, {name: unchanged[name] for name in RAW if name not in LATER} | later)
