"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places between its units, a unit being a word with the
white space before it, and the middle part moves to the end. Where the cuts
fall is drawn as a number of units. To find such a place in a long text, a
Fenwick tree over blocks of fixed length holds how many units end in each block
and how many code points it has; a descent by halved steps finds the block, and
only that block is searched for the place itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shelfstat.llm.words import text_of

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: UTF-8 bytes of a block.
BLOCK = 4096
#: Per cent of the texts that are rearranged, and of these, those that start with their suffix.
REARRANGED, SUFFIX_FIRST = 50, 80


class BlockTree:
    """Prefix sums of the units and code points of a text's blocks."""

    def __init__(self, units: list[int], points: list[int]):
        self.units, self.points = [0, *units], [0, *points]
        for block in range(1, len(self.units)):
            above = block + (block & -block)
            if above < len(self.units):
                self.units[above] += self.units[block]
                self.points[above] += self.points[block]

    def find(self, unit: int) -> tuple[int, int, int]:
        """The block in which the unit (counted from 1) ends, and the units and code points before that block."""
        block = units = points = 0
        step = 1 << len(self.units).bit_length()
        while step := step >> 1:
            if block + step < len(self.units) and units + self.units[block + step] < unit:
                block += step
                units += self.units[block]
                points += self.points[block]
        return block, units, points


class UnitText:
    """A UTF-8 text that tells where its units end."""

    def __init__(self, text: bytes, block: int = BLOCK):
        data = np.frombuffer(text, np.uint8)
        space = (data == 0x20) | (data - np.uint8(9) < 5)
        self.block = block
        self.ends = ~space
        self.ends[:-1] &= space[1:]
        self.ends[-1:] = True  # white space at the end is a unit of its own
        self.starts = (data & 0xC0) != 0x80  # the first byte of each code point
        blocks = np.arange(0, len(data), block)
        units, points = (np.add.reduceat(x, blocks, dtype=np.int64).tolist() if len(data) else [] for x in (self.ends, self.starts))
        self.n_units, self.tree = sum(units), BlockTree(units, points)

    def points_before(self, cut: int) -> int:
        """The code points of the first ``cut`` units."""
        if not cut:
            return 0
        block, units, points = self.tree.find(cut)
        inside = slice(block * self.block, (block + 1) * self.block)
        end = np.flatnonzero(self.ends[inside])[cut - units - 1]
        return points + int(np.count_nonzero(self.starts[inside][: end + 1]))


CUTS = StructType().add("n", LongType()).add("prefix_chars", LongType()).add("middle_chars", LongType())


@F.pandas_udf(CUTS)
def find_cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """The units of each text and the code points up to and between two cuts drawn by the given numbers."""
    found = []
    for data, *drawn in zip(text, one, other):
        units = UnitText(data)
        first, second = (units.points_before(cut) for cut in sorted(d % (units.n_units + 1) for d in drawn))
        found.append((units.n_units, first, second - first))
    return pd.DataFrame(found, columns=CUTS.names, dtype="int64")


def drawn_number(doc_id: Column, seed: int, which: int) -> Column:
    """The ``which``-th 32-bit number that the seed and the id draw."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * which + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, seed: int = 42, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) in a form drawn by its id.

    Returns doc_id, n (units), form, prefix_chars, middle_chars and output.
    ``plain`` output is the text itself and has no cuts: texts that are not
    drawn, empty or null ones, and those that contain a mark. ``psm`` gives
    prefix, suffix, middle and ``spm`` suffix, prefix, middle, each after its
    mark. Rows with one id are cut by the same numbers, as are all without an
    id. A text may be as long as a row can hold. Other columns are ignored.
    """
    number = [drawn_number(F.col("doc_id"), seed, i) for i in range(4)]
    text = F.col("text")
    cut = docs.select("doc_id", text_of().alias("text")).withColumn("cuts", find_cuts(text.cast("binary"), number[0], number[1]))
    plain = (text == "") | text.rlike("|".join(MARKS)) | (number[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(number[3] % 100 < suffix_first, "spm").otherwise("psm")
    first, length = (F.col("cuts").getField(c).cast("int") for c in ("prefix_chars", "middle_chars"))
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, length))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, first + length + 1, F.length(text)))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle))
    )
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "cuts.n", "form",
        F.when(moved, F.col("cuts.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cuts.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The original text of an output of ``rearrange``."""

    def part(mark: str) -> Column:
        found = F.substring_index(output, mark, -1)
        for following in MARKS:
            found = F.substring_index(found, following, 1)
        return found

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
