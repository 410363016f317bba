"""Texts that differ in a few characters, found without comparing all pairs."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.workspace import written

#: Two edits leave at least two of four parts of a text as they are.
PARTS = 4


def _kept_parts() -> list[tuple[int, int, int, int, int]]:
    """``(missing, first, first_shift, second, second_shift)`` for all effects of up to two edits.

    A shorter text, ``missing`` characters shorter, still has the longer one's two parts, each
    moved to the left by its shift.
    """
    steps = {0: [(0, 0), (1, -1), (-1, 1)], 1: [(0, 1), (1, 0)], 2: [(1, 1)]}
    ways = set()
    for missing, edits in steps.items():
        for first, second in combinations(range(PARTS), 2):
            for (one, two), before_first, before_second in product(edits, range(3), range(3)):
                if before_first <= before_second:
                    shifts = [(0, one, one + two)[n] for n in (before_first, before_second)]
                    ways.add((missing, first, shifts[0], second, shifts[1]))
    return sorted(ways)


def _part(text: str, length: Column, number: Column, shift: Column) -> Column:
    start = F.floor(length * number / PARTS)
    return F.substr(F.col(text), (start - shift + 1).cast("int"), (F.floor(length * (number + 1) / PARTS) - start).cast("int"))


def near_spellings(texts: DataFrame, one_edit_from: int, two_edits_from: int) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct ``texts(text, same)`` that are one or two edits apart.

    An edit inserts, deletes or replaces a character. One edit is allowed where the longer text
    has ``one_edit_from`` characters (``PARTS`` or more), two where it has ``two_edits_from``.
    Both texts need an equal ``same``. Each pair is returned once.

    Only texts that share two of four parts, in nearly the same places, are compared. The keys
    of a text are bounded in number, whatever its length, and hold half of its characters.
    """
    length = F.char_length("text")
    ways = F.array(*(F.struct(*(F.lit(x).alias(n) for x, n in zip(way, "mfgst", strict=True))) for way in _kept_parts()))
    pairs = F.array(*(F.struct(F.lit(f).alias("f"), F.lit(s).alias("s")) for f, s in combinations(range(PARTS), 2)))

    def key(size: Column, way: str, first_shift: Column, second_shift: Column) -> Column:
        first, second = F.col(f"{way}.f"), F.col(f"{way}.s")
        return F.xxhash64(
            "same", size, first, second, _part("text", size, first, first_shift), _part("text", size, second, second_shift)
        ).alias("key")

    longer = texts.where(length >= one_edit_from).select("*", F.explode(pairs).alias("way"))
    longer = longer.select(F.col("text").alias("a"), F.col("same").alias("same_a"), key(length, "way", F.lit(0), F.lit(0)))
    size = length + F.col("way.m")
    shorter = texts.where(length >= one_edit_from - 2).select("*", F.explode(ways).alias("way")).where(size >= one_edit_from)
    shorter = shorter.select(
        F.col("text").alias("b"), F.col("same").alias("same_b"), key(size, "way", F.col("way.g"), F.col("way.t"))
    ).distinct()
    most = F.greatest(F.char_length("a"), F.char_length("b"))
    edits = F.levenshtein("a", "b", 2)
    near = longer.join(shorter, "key").where(
        (F.col("a") != F.col("b"))
        & F.col("same_a").eqNullSafe(F.col("same_b"))
        & ((edits == 1) & (most >= one_edit_from) | (edits == 2) & (most >= two_edits_from))
    )
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, leader)`` for every node of ``links(a, b)``: the smallest node that a chain reaches.

    Each step takes the smallest leader among a node and its neighbours, and then that leader's
    own leader, so that long chains close in few steps. Every step is stored in shared storage.
    """
    both = written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "spelling-links")
    leaders = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("leader")), "spelling-leaders")
    while True:
        seen = both.join(leaders.select(F.col("node").alias("b"), "leader"), "b").groupBy(F.col("a").alias("node"))
        lowest = leaders.withColumnRenamed("leader", "old").join(seen.agg(F.min("leader").alias("low")), "node")
        lowest = lowest.select("node", "old", F.least("old", "low").alias("low"))
        jump = leaders.select(F.col("node").alias("low"), F.col("leader").alias("next"))
        stepped = written(lowest.join(jump, "low").select("node", "old", F.least("low", "next").alias("leader")), "spelling-leaders")
        leaders = stepped.select("node", "leader")
        if stepped.where("old != leader").isEmpty():
            return leaders
