"""Near-duplicate documents by SimHash fingerprints and exact tiled comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import storage
from crashlens.llm.components import connected_components
from crashlens.workspace import new_work_dir, written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 16_384
_ROWS_AT_ONCE = 64


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Letters A to Z count as lower case and words are runs without ASCII white space. A bit is
    set when more than half of the shingles' XXH64 hashes have it. A text shorter than one
    shingle is a single shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(texts: pd.Series, shingle_words: int) -> pd.Series:
    values = np.array([fingerprint_text(t, shingle_words) for t in texts], dtype=np.uint64)
    return pd.Series(values.view(np.int64))


def _write_tile(folder: str):
    def write(key, group: pd.DataFrame) -> pd.DataFrame:
        path, out = storage.create(folder, "tile", ".bin")
        with out:
            out.write(group["code"].to_numpy(np.int64).tobytes())
            out.write(group["id"].to_numpy(np.int64).tobytes())
        return pd.DataFrame({"ones": [key[0]], "tile": [key[1]], "path": [path], "n": [len(group)]})

    return write


def _read_tile(path: str) -> tuple[np.ndarray, np.ndarray]:
    with storage.open_file(path) as file:
        both = np.frombuffer(file.read(), dtype=np.int64)
    return both[: len(both) // 2].view(np.uint64), both[len(both) // 2 :]


def _merge(root: np.ndarray, row: int, linked: np.ndarray) -> None:
    """Put a row and what it links to into one group, named by its smallest member."""
    groups = np.unique(np.append(root[linked], root[row]))
    if len(groups) > 1:
        root[np.isin(root, groups)] = groups[0]


def _compare_tiles(tiles: list[tuple[int, int, str]], max_distance: int):
    """Links of each tile to itself and to the later tiles that can hold neighbours.

    Two fingerprints differ in at least as many bits as their population counts do, so tiles
    further apart than ``max_distance`` ones are never read. Of the links found, a spanning
    forest is returned: it joins the same documents with at most one row for each of them and
    tile, however large a group of near copies is.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for place in (p for batch in batches for p in batch["place"]):
            ones, _, path = tiles[place]
            codes, ids = _read_tile(path)
            own = len(codes)
            root = np.arange(own)
            for other in range(place, len(tiles)):
                if tiles[other][0] - ones > max_distance:
                    break
                partner_codes, partner_ids = (codes, ids) if other == place else _read_tile(tiles[other][2])
                shift = 0 if other == place else own
                if shift:
                    root = np.append(root[:own], np.arange(own, own + len(partner_codes)))
                for start in range(0, own, _ROWS_AT_ONCE):
                    rows = codes[start : start + _ROWS_AT_ONCE, None]
                    near = np.bitwise_count(rows ^ partner_codes[None, :]) <= max_distance
                    for row in np.flatnonzero(near.sum(1) > (0 if shift else 1)):
                        _merge(root, start + row, np.flatnonzero(near[row]) + shift)
                if shift:
                    joined = np.flatnonzero(root[own:] < own)
                    if len(joined):
                        yield pd.DataFrame({"a": partner_ids[joined], "b": ids[root[own + joined]]})
            joined = np.flatnonzero(root[:own] != np.arange(own))
            if len(joined):
                yield pd.DataFrame({"a": ids[joined], "b": ids[root[joined]]})

    return compare


def link_fingerprints(codes: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all ids whose fingerprints are at most ``max_distance`` bits apart.

    ``codes`` has one row per distinct 64-bit ``code`` with an integer ``id``. Rows are dealt
    by population count into tiles of about ``tile_rows``, stored as small binary files, and
    every pair of tiles within reach is compared exactly.
    """
    spark: SparkSession = codes.sparkSession
    codes = codes.withColumn("ones", F.bit_count("code"))
    counts = {r["ones"]: r["count"] for r in codes.groupBy("ones").count().collect()}  # 65 rows at most
    parts = F.element_at(
        F.create_map(*(F.lit(x) for k, n in (counts or {0: 0}).items() for x in (k, 1 + n // tile_rows))), F.col("ones")
    )
    folder = new_work_dir(spark, "simhash-tiles")
    stored = written(
        codes.withColumn("tile", F.pmod(F.xxhash64("code"), parts).cast("int"))
        .groupBy("ones", "tile")
        .applyInPandas(_write_tile(folder), "ones int, tile int, path string, n long"),
        "simhash-tiles",
    )
    tiles = sorted((r["ones"], r["tile"], r["path"]) for r in stored.select("ones", "tile", "path").collect())
    places = spark.range(0, len(tiles), 1, max(1, len(tiles))).select(F.col("id").cast("int").alias("place"))
    return places.mapInPandas(_compare_tiles(tiles, max_distance), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in ``max_distance`` bits or fewer, and
    grouped with everything reachable over links; ``component_id`` is the group's smallest
    ``doc_id``. NULL, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows are returned as often as they came; rows without ``doc_id`` join the
    group of their fingerprint. Other columns are ignored. An empty table gives no rows.
    """
    code_of = F.pandas_udf(lambda texts: _fingerprints(texts, shingle_words), "long")
    prints = written(docs.select(F.col("doc_id").cast("long"), code_of("text").alias("code")), "simhash")
    classes = prints.groupBy("code").agg(F.min("doc_id").alias("id"))
    links = link_fingerprints(classes.where("id IS NOT NULL"), max_distance, tile_rows)
    groups = connected_components(links)
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "code", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the smallest ``doc_id`` stays.

    Takes the options of :func:`near_duplicate_groups`. Rows without ``doc_id`` cannot be told
    apart and are kept.
    """
    copies = near_duplicate_groups(docs, **options).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
