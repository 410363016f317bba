"""First sightings of keys in a stream, for exactly-once "new key" logic.

A streaming aggregation per key keeps the batch time the key was first and last seen. In
update mode each batch emits the keys it touched; a key whose first and last times are
equal appeared for the first time in that batch. Unlike ``dropDuplicates``, the aggregation
is partially computed in each task before the shuffle, so a block of repeated rows of one
key never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_SEEN = "_first_seen"
LAST_SEEN = "_last_seen"


def sightings(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key of ``stream``: the batch times it was first and last seen (streaming state)."""
    return (
        stream.select(*key, F.current_timestamp().alias("_seen"))
        .groupBy(*key)
        .agg(F.min("_seen").alias(FIRST_SEEN), F.max("_seen").alias(LAST_SEEN))
    )


def first_seen_now() -> Column:
    """True for a key emitted by :func:`sightings` in the batch that first saw it."""
    return F.col(FIRST_SEEN) == F.col(LAST_SEEN)


def new_keys(batch: DataFrame) -> DataFrame:
    """The keys of a :func:`sightings` batch that are new in it, without the sighting times."""
    return batch.where(first_seen_now()).drop(FIRST_SEEN, LAST_SEEN)
