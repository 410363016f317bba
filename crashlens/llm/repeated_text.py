"""Removal of long byte strings that occur earlier in the corpus, found with suffix arrays.

1. Every text picks anchors: the smallest hash in each stretch of a string's length. Equal
   strings pick equal anchors, so a repeated string shares at least one with its first copy.
2. Each anchor stands for its neighbourhood, all strings that can hold it. Equal
   neighbourhoods are counted once: the first one stays, later ones are repeats as a whole.
3. The different neighbourhoods of a repeated anchor are dealt into shards by anchor. A
   suffix array for each shard finds which of their strings are equal.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Length in bytes of the strings that may not repeat.
STRING_BYTES = 100
_STRETCH = 64  # hashes among which the smallest is an anchor; a power of two
_GRAM = STRING_BYTES - _STRETCH + 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Text in which anchors are looked for at once; it takes some 73 times as much memory.
STRETCH_BYTES = 1_000_000
#: Neighbourhoods that a task compares before it sends them on, about.
ROWS_COMPARED = 1_000_000
#: Text in one suffix array, about; larger groups are cut into several.
SHARD_BYTES = 800_000
MOST_SUFFIXES = 2**21 - 1


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(size, _BASE), np.full(size, _INVERSE)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def _sliding(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """The best of each value and the ``_STRETCH - 1`` after it; the end is cut off."""
    width = 1
    while width < _STRETCH:
        values = best(values[:-width], values[width:])
        width *= 2
    return values


def find_anchors(texts: list[bytes]) -> pd.DataFrame:
    """Anchors of texts: ``text`` (its place), ``anchor`` hash, ``around`` (hash of the
    neighbourhood) and the neighbourhood's ``start`` and ``end`` in the text."""
    texts_at = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    if len(data) < STRING_BYTES:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("text", "anchor", "around", "start", "end")})
    ups, downs = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * ups[: len(data)])])

    def hashed(start: np.ndarray | slice, end: np.ndarray | slice, down: np.ndarray) -> np.ndarray:
        value = (sums[end] - sums[start]) * down
        value = (value ^ (value >> np.uint64(32))) * _MIX
        return value ^ (value >> np.uint64(29))

    grams = hashed(slice(0, len(data) - _GRAM + 1), slice(_GRAM, None), downs[: len(data) - _GRAM + 1])
    ranks = (grams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = _sliding(ranks, np.minimum)  # one for each string of STRING_BYTES
    owner = np.repeat(np.arange(len(texts)), np.diff(texts_at))
    lowest[owner[: len(lowest)] != owner[STRING_BYTES - 1 :]] = 0  # strings that would span two texts
    edge = np.zeros(_STRETCH - 1, np.uint32)
    places = np.flatnonzero(ranks == _sliding(np.concatenate([edge, lowest, edge]), np.maximum))
    text = owner[places]
    start = np.maximum(places - _STRETCH + 1, texts_at[text])
    end = np.minimum(places + STRING_BYTES, texts_at[text + 1])
    around = hashed(start, end, downs[start]) ^ ((places - start) * 1000 + (end - start)).astype(np.uint64)
    return pd.DataFrame(
        {
            "text": text,
            "anchor": grams[places].view(np.int64),
            "around": around.view(np.int64),
            "start": start - texts_at[text],
            "end": end - texts_at[text],
        }
    )


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _stretches(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[list[tuple[int, int]], list[bytes]]]:
    """Texts that are new to this task, about ``size`` bytes at a time.

    Yields places ``(doc_id, offset)`` and the bytes there. Longer texts are cut into stretches
    that share just less than a string, so each string lies in one stretch.
    """
    seen: set[bytes] = set()
    places, parts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], map(_bytes_of, batch["text"]), strict=True):
            digest = hashlib.blake2b(text, digest_size=16).digest()
            if digest in seen:
                continue
            seen.add(digest)
            for offset in range(0, len(text) - STRING_BYTES + 1, size):
                places.append((doc_id, offset))
                parts.append(text[offset : offset + size + STRING_BYTES - 1])
                held += len(parts[-1])
                if held >= size:
                    yield places, parts
                    places, parts, held = [], [], 0
    if parts:
        yield places, parts


def _without_repeats(found: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The first of each neighbourhood in ``found``, and the spans that the others cover.

    Spans have no ``around``, and an ``anchor`` that spreads them over tasks.
    """
    again = found.duplicated(["anchor", "around"]).to_numpy()
    yield found[~again]
    doc_id, start, end = (found[c].to_numpy()[again] for c in ("doc_id", "start", "end"))
    if len(doc_id):
        new = np.append(True, (doc_id[1:] != doc_id[:-1]) | (start[1:] > end[:-1]))
        last = np.append(new[1:], True)
        spans = pd.DataFrame({"doc_id": doc_id[new], "start": start[new], "end": end[last]})
        spans["anchor"] = (spans["doc_id"].to_numpy().view(np.uint64) * _MIX + start[new].astype(np.uint64) * _BASE).view(np.int64)
        spans["around"] = pd.array([None] * len(spans), dtype="Int64")
        yield spans[found.columns]


def _anchors(batches: Iterator[pd.DataFrame], stretch_bytes: int) -> Iterator[pd.DataFrame]:
    """Anchors of each text that is new to this task; rows come in order of ``doc_id``.

    Of equal neighbourhoods that lie close together only the first gets on, so that text which
    very many documents share sends few rows to the task of its anchor.
    """
    waiting, rows = [], 0
    for places, parts in _stretches(batches, stretch_bytes):
        found = find_anchors(parts)
        doc_id, offset = np.array(places, dtype=np.int64).T
        found["doc_id"] = doc_id[found["text"]]
        found["start"] += offset[found["text"]]
        found["end"] += offset[found["text"]]
        waiting.append(found[["anchor", "around", "doc_id", "start", "end"]])
        rows += len(found)
        if rows >= ROWS_COMPARED:
            yield from _without_repeats(pd.concat(waiting, ignore_index=True))
            waiting, rows = [], 0
    if waiting:
        yield from _without_repeats(pd.concat(waiting, ignore_index=True))


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (place["anchor"], doc_id, place["start"], text[place["start"] : place["end"]])
            for doc_id, text, places in zip(batch["doc_id"], map(_bytes_of, batch["text"]), batch["places"], strict=True)
            for place in places
        ]
        yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "piece"])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in sorted order, by Larsson-Sadakane refinement.

    Suffixes start out grouped by four bytes. Each round sorts only the groups that are still
    open, by the group of the suffix that follows at the depth reached, and doubles the depth.
    """
    size = len(data)
    if size > MOST_SUFFIXES:
        raise ValueError(f"a suffix array holds at most {MOST_SUFFIXES} bytes")
    # Keys carry the suffix in their lowest bits: plain sorts are much faster than indirect ones.
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(4, np.uint64)])
    keys = np.zeros(size, np.uint64)
    for i in range(4):
        keys = (keys << np.uint64(9)) | padded[i : i + size]
    order, firsts = _sort_packed(keys, np.arange(size))
    places = np.arange(size)
    rank = np.zeros(size + 1, np.int64)  # the end of the text comes before any suffix
    reached = 4
    while True:
        rank[order[places]] = np.maximum.accumulate(np.where(firsts, places, 0)) + 1
        places = places[~(firsts & np.append(firsts[1:], True))]
        if not len(places):
            return order
        suffixes = order[places]
        keys = (rank[suffixes] << 21) | rank[np.minimum(suffixes + reached, size)]
        order[places], firsts = _sort_packed(keys.astype(np.uint64), suffixes)
        reached *= 2


def _sort_packed(keys: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their keys of up to 42 bits, and which of them start a new key."""
    packed = np.sort((keys << np.uint64(21)) | suffixes.astype(np.uint64))
    keys = packed >> np.uint64(21)
    return (packed & np.uint64(MOST_SUFFIXES)).astype(np.int64), np.append(True, keys[1:] != keys[:-1])[: len(keys)]


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int = STRING_BYTES) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix in order shares with the one before it.

    Kasai's rule: a suffix shares at least one byte less than the suffix that starts one byte
    earlier. It runs over many stretches of the text side by side.
    """
    size, stretch = len(data), 64
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(most + 1, np.uint8)])
    shared = np.zeros(size, np.int64)
    lanes = np.arange(0, size, stretch)
    length = np.zeros(len(lanes), np.int64)
    for step in range(stretch):
        here = lanes + step
        inside = here < size
        lanes, here, length = lanes[inside], here[inside], np.maximum(length[inside] - 1, 0)
        there = before[here]
        length[there < 0] = 0
        room = np.minimum(most, size - np.maximum(here, there))
        active = np.flatnonzero((there >= 0) & (length < room))
        while len(active):
            at = length[active]
            same = padded[here[active] + at] == padded[there[active] + at]
            active = active[same]
            length[active] += 1
            active = active[length[active] < room[active]]
        shared[here] = length
    return shared[order]


class Shard:
    """Strings of some neighbourhoods in sorted order, each with its earliest place."""

    def __init__(self, doc_ids: np.ndarray, starts: np.ndarray, pieces: list[bytes]):
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        begin = np.cumsum(lengths) - lengths
        piece = np.repeat(np.arange(len(pieces)), lengths)
        offset = np.arange(len(self.data)) - begin[piece]
        order = suffix_array(self.data)
        run = np.cumsum(common_prefixes(self.data, order) < STRING_BYTES)
        whole = (offset + STRING_BYTES <= lengths[piece])[order]  # else the string leaves its piece
        self.at, run = order[whole], run[whole]
        self.docs, doc = np.unique(doc_ids, return_inverse=True)
        self.place = ((doc[piece] << 32) | (starts[piece] + offset))[self.at]  # sorts like (doc_id, start)
        new = np.diff(run, prepend=-1) != 0
        self.heads, self.of_run = np.flatnonzero(new), np.cumsum(new) - 1
        first = np.minimum.reduceat(self.place, self.heads) if len(run) else self.place
        self.earliest = np.stack([self.docs[first >> 32], first & 0xFFFFFFFF], axis=1)

    def strings(self) -> np.ndarray:
        """One string for each run, in sorted order."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, STRING_BYTES)
        return np.ascontiguousarray(windows[self.at[self.heads]]).view(f"S{STRING_BYTES}").ravel()

    def merge(self, other: Shard) -> None:
        """Give strings that both shards have their earliest place in either, by binary search."""
        own, theirs = self.strings(), other.strings()
        if not len(own) or not len(theirs):
            return
        place = np.minimum(np.searchsorted(theirs, own), len(theirs) - 1)
        mine = np.flatnonzero(theirs[place] == own)
        yours = place[mine]
        a, b = self.earliest[mine], other.earliest[yours]
        later = (b[:, 0] < a[:, 0]) | ((b[:, 0] == a[:, 0]) & (b[:, 1] < a[:, 1]))
        self.earliest[mine] = other.earliest[yours] = np.where(later[:, None], b, a)

    def repeats(self) -> pd.DataFrame:
        """Spans covered by strings that start earlier elsewhere."""
        doc_id, start = self.docs[self.place >> 32], self.place & 0xFFFFFFFF
        again = (doc_id != self.earliest[self.of_run, 0]) | (start != self.earliest[self.of_run, 1])
        places = np.unique(self.place[again])
        # Places of one document lie closer than a string's length if their strings touch.
        new = np.diff(places, prepend=-STRING_BYTES - 1) > STRING_BYTES
        last = np.append(np.flatnonzero(new)[1:], len(places))[: new.sum()] - 1
        start, end = places[new] & 0xFFFFFFFF, (places[last] & 0xFFFFFFFF) + STRING_BYTES
        return pd.DataFrame({"doc_id": self.docs[places[new] >> 32], "start": start, "end": end})


def _sorted_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats among the neighbourhoods of each anchor; rows come in order of the anchor."""

    def solved(pieces: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sizes = pieces["piece"].map(len).to_numpy()
        before = np.cumsum(sizes) - sizes
        anchor = pieces["anchor"].to_numpy()
        starts = np.maximum.accumulate(np.where(np.append(True, anchor[1:] != anchor[:-1]), before, 0))
        for _, group in pieces.groupby(starts // SHARD_BYTES):
            within = (before - starts)[pieces.index.get_indexer(group.index)] // SHARD_BYTES
            shards = [
                Shard(p["doc_id"].to_numpy(), p["start"].to_numpy(), p["piece"].tolist())
                for _, p in group.groupby(within)
            ]
            for _ in range(2 if len(shards) > 2 else 1):  # the second round spreads what the first found
                for i, shard in enumerate(shards):
                    for other in shards[i + 1 :]:
                        shard.merge(other)
            for shard in shards:
                yield shard.repeats()

    waiting, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        size += int(batch["piece"].map(len).sum())
        if size >= SHARD_BYTES:
            rows = pd.concat(waiting, ignore_index=True)
            open_anchor = rows["anchor"] == rows["anchor"].iloc[-1]  # more of it may follow
            if not open_anchor.all():
                yield from solved(rows[~open_anchor])
            waiting = [rows[open_anchor]]
            size = int(waiting[0]["piece"].map(len).sum()) if not open_anchor.all() else 0
    if waiting:
        yield from solved(pd.concat(waiting, ignore_index=True))


def repeated_spans(docs: DataFrame, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """``(doc_id, start, end)``: byte spans of ``docs(doc_id, text)`` that repeat earlier text.

    A span is covered by strings of ``STRING_BYTES`` bytes that also start earlier: in a
    document with a smaller id, or earlier in the same one. Spans may overlap.
    """
    anchors = docs.sortWithinPartitions("doc_id").mapInPandas(
        functools.partial(_anchors, stretch_bytes=stretch_bytes), "anchor long, around long, doc_id long, start int, end int"
    )
    same = Window.partitionBy("anchor").orderBy("around", "doc_id", "start")
    judged = anchors.select(
        "*",
        F.lag("around").over(same).alias("before"),
        F.lead("around").over(same).alias("after"),
    ).where("around IS NULL OR before IS NOT NULL OR after IS NOT NULL")
    whole = judged.where("around IS NULL OR before = around").select("doc_id", "start", "end")
    places = (
        judged.where("around IS NOT NULL AND (before IS NULL OR before <> around)")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "start", "end")).alias("places"))
    )
    pieces = docs.join(places, "doc_id").mapInPandas(_cut_out, "anchor long, doc_id long, start int, piece binary")
    shards = pieces.repartition("anchor").sortWithinPartitions("anchor")
    partial = shards.mapInPandas(_sorted_shards, "doc_id long, start int, end int")
    payload = docs.select("doc_id", F.sha1(F.encode("text", "UTF-8")).alias("digest"), F.octet_length("text").alias("end"))
    first = payload.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = payload.join(first, "digest").where((F.col("doc_id") > F.col("first")) & (F.col("end") >= STRING_BYTES))
    return whole.unionByName(partial).unionByName(copies.select("doc_id", F.lit(0).alias("start"), "end"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without its spans, and the number of separate runs removed."""
    kept, runs, done = [], 0, 0
    reached = -1
    for start, end in sorted(spans):
        if start > reached:
            kept.append(text[done:start])
            runs += 1
        reached = max(reached, end)
        done = reached
    kept.append(text[done:])
    return b"".join(kept), runs


def _summaries(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(map(_bytes_of, texts), spans, strict=True):
        places = [] if own is None else [(int(x) >> 32, int(x) & 0xFFFFFFFF) for x in own]
        kept, runs = cut_spans(text, places)
        rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """What is left of each document without text that occurs earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of
    ``docs(doc_id, text)``: sizes in UTF-8 bytes, the number of separate runs removed and the
    SHA-256 of the rest. NULL and empty texts have nothing to remove. Ids must be distinct;
    rows without one are left out. Long texts are searched ``stretch_bytes`` at a time, which
    bounds memory and changes no result.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans = repeated_spans(docs, stretch_bytes).groupBy("doc_id").agg(F.collect_list(packed).alias("spans"))
    summary = F.pandas_udf(_summaries, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return docs.join(spans, "doc_id", "left").select("doc_id", summary("text", "spans").alias("s")).select("doc_id", "s.*")


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated text of the whole documents table."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
