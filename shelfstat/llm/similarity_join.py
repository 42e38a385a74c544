"""Groups of near-duplicate texts by a prefix-tree join of their word n-grams.

Texts are sets of word n-grams, and two are linked when the sets' Jaccard
similarity reaches ``SIMILARITY``. Equal sets are joined first. The n-grams
with the smallest hashes of each set, its sketch, then tell which sets can have
a partner: linked sets share most of their sketches, so the rarest of the
shared n-grams, all but the last few that a link needs anyway, must hold a
common one. Sets connected by such n-grams form a cluster and meet in one tree.
Where passages chain many sets together, those that hold the same rare n-gram
meet in a tree of their own instead, so that a set is compared with its
neighbours and not with the whole chain. Sets that share too little with all
others of a tree leave it first. The ordered rest is stored by shared
beginnings; a search carries the overlap along them, and sets whose group is
known are left out of the next ones.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.hashing import range_hashes, run_hashes, word_hashes
from shelfstat.llm.selection import joined, one_of_each, row_key
from shelfstat.llm.words import text_of
from shelfstat.operators.components import components
from shelfstat.session import stored

SHINGLE = 5
#: Per cent of the union that two linked sets share.
SIMILARITY = 75
#: N-grams in a sketch, and how many of them linked sets have in common at least. Sets up to the size of
#: a sketch are compared whole; of larger ones, one link in 10^13 has fewer in common.
SKETCH, COMMON = 64, 20
#: Sets, and n-grams in them, that are searched in one tree; larger trees are searched in pairs of parts.
TREE_SETS, TREE_SHINGLES = 1000, 2_000_000
#: Sets, and n-grams in them, that one task handles.
TASK_SETS, TASK_SHINGLES = 4000, 4_000_000
#: Sets with a candidate whose keys are sent to every task that reads texts; more are joined by a shuffle of all texts.
SENT_KEYS = 4_000_000
#: Larger clusters are taken apart, where an n-gram is rare when so few sets hold it.
CLUSTER_SETS, FEW = 50, 16


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct n-grams of a text's word hashes, in order; a shorter text is one n-gram."""
    words = np.asarray(words).astype(np.int64).view(np.uint64)
    if len(words) < SHINGLE:
        return range_hashes(words, np.zeros(1, int), np.full(1, len(words)))[: len(words)]
    return np.unique(run_hashes(words, SHINGLE))


def similar(common, a, b):
    """Whether sets of ``a`` and ``b`` elements are linked that have ``common`` ones; numbers or arrays."""
    return 100 * common >= SIMILARITY * (a + b - common)


class PrefixTree:
    """Ordered sets of small numbers by their shared beginnings, which are stored once.

    A walk through the tree enters and leaves elements on its way from each set to
    the next. Those of them that another set holds add up to its overlap with each set.
    """

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = np.array(sorted(members, key=lambda i: sets[i].astype(">u4").tobytes()), int)
        path, entered, left = np.empty(0, int), [], []
        for i in self.members:
            size = min(len(path), len(sets[i]))
            differ = np.flatnonzero(path[:size] != sets[i][:size])
            same = int(differ[0]) if len(differ) else size
            left.append(path[same:])
            entered.append(sets[i][same:])
            path = sets[i]
        self.steps = [(np.concatenate(part), np.cumsum([len(p) for p in part])) for part in (entered, left)]

    def common(self, held: np.ndarray) -> np.ndarray:
        """How many elements each of ``members`` shares with a set; ``held`` tells for every number whether it has it."""
        entered, left = (np.concatenate([[0], np.cumsum(held[e], dtype=np.int32)])[ends] for e, ends in self.steps)
        return entered - left


def shared_elements(sets: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of the sets that may be linked with another, and their elements that others hold, numbered from 0.

    A set that shares too few elements with all others together is linked with none of them.
    """
    sizes = np.array([len(s) for s in sets])
    members = np.flatnonzero(sizes)
    while len(members):
        _, numbers, holders = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True, return_counts=True)
        shared = [n[holders[n] > 1] for n in np.split(numbers, np.cumsum(sizes[members])[:-1])]
        found = np.array([len(s) for s in shared])
        able = similar(found, sizes[members], found)
        if able.mean() > 0.9:  # the few others are searched too, as each turn may find one more
            return members, shared
        members = members[able]
    return members, []


def linked_groups(sets: list[np.ndarray]) -> list[int]:
    """For each set, the position of one set that all sets linked with it share."""
    groups = np.arange(len(sets))
    members, shared = shared_elements(sets)
    if not len(members):
        return groups.tolist()
    sizes = np.array([len(sets[i]) for i in members])
    held = np.zeros(1 + max(int(s.max(initial=0)) for s in shared), bool)
    free = np.ones(len(members), bool)  # not in a group yet
    tree = PrefixTree(shared, np.arange(len(members)))
    for first in range(len(members)):
        reached = [first] if free[first] else []
        free[reached] = False
        while reached:
            at = reached.pop()
            if 2 * free[tree.members].sum() < len(tree.members):
                if not free.any():
                    break
                tree = PrefixTree(shared, np.flatnonzero(free))
            held[shared[at]] = True
            near = tree.members[similar(tree.common(held), sizes[at], sizes[tree.members])]
            held[shared[at]] = False
            near = near[free[near]]
            free[near] = False
            groups[members[near]] = members[first]
            reached += near.tolist()
    return groups.tolist()


def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(row, doc_id, words) to the size, digest and sketch of each set."""
    for batch in batches:
        sets = [shingle_set(w) for w in batch["words"]]
        yield pd.DataFrame(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "sketch": [s[:SKETCH].view(np.int64) for s in sets],
            }
        )


def join_sets(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) between the sets of each tree in ``rows``."""
    found = []
    for _, tree in rows.groupby(["tree", "low", "high"]):
        nodes = tree["node"].to_numpy()
        groups = linked_groups([shingle_set(w) for w in tree["words"]])
        found.append(pd.DataFrame({"a": nodes, "b": nodes[groups]}))
    return pd.concat(found)


def least_common(size: Column) -> Column:
    """How many n-grams of its sketch a set has in common with that of any set it is linked with."""
    whole = F.ceil(size * SIMILARITY / 100) - F.greatest(F.lit(0), F.floor(size * 100 / SIMILARITY) - SKETCH)
    return F.when(size <= SKETCH, whole).otherwise(COMMON)


def parts_of(members: DataFrame) -> DataFrame:
    """Into how many parts the sets of each tree are divided; ``members`` has tree, node and n_shingles."""
    load = F.greatest(F.count("node") / TREE_SETS, F.sum("n_shingles") / TREE_SHINGLES)
    return members.groupBy("tree").agg(F.ceil(load).alias("parts"))


def fewest(links: DataFrame) -> DataFrame:
    """``links`` (node, first) of sets to a few others each, by fewer rows that connect the same sets."""
    found = links.groupBy("node").agg(F.min("first").alias("least"), F.collect_set("first").alias("firsts"))
    return found.select(F.explode(F.array_union("firsts", F.array("node"))).alias("node"), "least").where("node != least").distinct()


def find_trees(sets: DataFrame) -> DataFrame:
    """(tree, node, n_shingles): where ``sets`` (node, n_shingles, sketch) that may be linked meet."""
    sketched = sets.select("node", "n_shingles", F.explode("sketch").alias("shingle"))
    shared = sketched.groupBy("shingle").count().where("count > 1")
    rare = (
        joined(sketched, shared, ["shingle"]).groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("found"))
        .withColumn("use", F.size("found") - least_common(F.col("n_shingles")) + 1)
        .where("use > 0")
        .select("node", F.inline(F.slice("found", F.lit(1), F.col("use").cast("int"))))
        .select("node", "shingle", (F.col("count") > FEW).alias("common"))
    )
    rare = stored(rare)
    first = rare.groupBy("shingle").agg(F.min("node").alias("first"))
    links = stored(joined(rare, first, ["shingle"]).select("node", "first", "common").distinct())
    sizes = sets.select("node", "n_shingles")
    columns = ["tree", "node", "n_shingles"]
    clusters = components(fewest(links)).withColumnRenamed("component", "tree")
    clusters = stored(clusters.join(sizes, "node").select(columns))
    counted = stored(joined(clusters, clusters.groupBy("tree").count(), ["tree"]))
    large = counted.where(F.col("count") > CLUSTER_SETS)
    if large.isEmpty():
        return clusters
    small = counted.where(F.col("count") <= CLUSTER_SETS)
    return small.select(columns).unionByName(take_apart(links, large.select("node", "n_shingles")))


def take_apart(links: DataFrame, sets: DataFrame) -> DataFrame:
    """``find_trees`` for ``sets`` (node, n_shingles) of large clusters.

    Sets connected by common n-grams stay together. All that share a rare one
    are linked with the same first set, and meet in its tree where they are not together yet.
    """
    inside = stored(links.join(sets, "node"))
    together = stored(components(fewest(inside.where("common"))))
    near = inside.where("NOT common").join(together, "node", "left").withColumn("place", F.coalesce("component", "node"))
    apart = near.groupBy("first").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low != high")
    # inverted numbers keep these trees apart from those of common n-grams
    around = joined(near, apart.select("first"), ["first"]).select(F.bitwise_not("first").alias("tree"), "node", "n_shingles")
    return around.unionByName(together.join(sets, "node").select(F.col("component").alias("tree"), "node", "n_shingles"))


def words_by_row(docs: DataFrame) -> DataFrame:
    """``docs`` (row, text and others) with hashes of the words, A-Z in lower case, instead of the text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.withColumn("words", word_hashes(F.translate(text_of(), upper, upper.lower()))).drop("text")


def with_rows(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``docs`` (row, text) of the keys in ``nodes`` (node), each once."""
    few = nodes.count() <= SENT_KEYS
    return docs.join(F.broadcast(nodes) if few else nodes, docs["row"] == nodes["node"]).select("node", "text").dropDuplicates(["node"])


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with each row's key in ``row``, and its component's number and rows in ``group`` and ``size``."""
    texts = docs.select(row_key().alias("row"), "doc_id", "text")
    described = stored(
        words_by_row(texts).mapInPandas(describe, "row long, doc_id long, n_shingles long, digest binary, sketch array<long>")
    )
    sets = stored(
        described.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
             F.any_value("sketch").alias("sketch"), F.count(F.lit(1)).alias("rows"))
    )
    members = stored(find_trees(sets))
    # sets of a large tree meet in one for each pair of its parts
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = joined(members, parts_of(members), ["tree"]).select("*", part.alias("part"), other.alias("other"))
    trees = placed.select(
        "tree", "node", "n_shingles", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    total = trees.agg(F.count("node") / TASK_SETS, F.sum("n_shingles") / TASK_SHINGLES).first()
    tasks = max(1, *(math.ceil(load or 0) for load in total))
    candidates = words_by_row(with_rows(texts, stored(members.select("node").distinct())))
    links = (
        candidates.join(trees.drop("n_shingles"), "node")
        .withColumn("task", F.pmod(F.xxhash64("tree", "low", "high"), F.lit(tasks)))
        .groupBy("task").applyInPandas(join_sets, "a long, b long")
    )
    grouped = sets.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = grouped.select("digest", "component").join(
        grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("rows").alias("size")), "component"
    )
    return described.select("row", "doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "row", "doc_id", "n_shingles", F.col("component").alias("group"), "size",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate component of every row of ``docs`` (``doc_id``, ``text``).

    Words are compared with A-Z in lower case. Returns doc_id, n_shingles,
    component_id: the smallest doc_id that links lead to, the row's own
    included. Texts without words, null ones included, are linked with
    nothing. Rows that repeat an id count each; a null id names no component,
    so one alone has a null component_id. Other columns are ignored.
    """
    return find_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, all columns kept."""
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return one_of_each(docs, find_near_duplicates(docs).where("size > 1").select("doc_id", "row", "group", kept))
