"""Cheapest repair of conversations, as an audit of one letter per edit.

A repaired conversation is empty, or has an optional system turn and then user and assistant
in turns. Rows are kept (K), given another role (R) or deleted (D), and empty turns inserted
(I). A dynamic program walks each conversation in order of its turns and holds the cheapest
audit for each role that the repaired text may end in. These audits share their beginnings as
linked nodes, so a step costs one node however long the conversation is.

Conversations lie sorted over all partitions, and a large one spans several. Each stretch of
it is solved for every role that may come before, and the stretches are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crashlens.workspace import written

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Initials the repaired text may end in; nothing at first.
ENDS = ("", "s", "u", "a")
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {("s", "u"), ("u", "a"), ("a", "u")}
#: Rows and characters of one conversation that are solved in one go.
STRETCH_ROWS, STRETCH_CHARS = 10_000, 16_000_000
HASH_PRIME, HASH_BASE = 2**61 - 1, 911_382_323_713


class Audit:
    """The letters up to one row, as a node that links to the letters before that row."""

    __slots__ = ("above", "piece", "code")

    def __init__(self, before: Audit | None, piece: str):
        self.piece = piece
        self.above: list[Audit] = []
        self.code = 0
        if before is not None:
            self.code = (before.code * HASH_BASE + int.from_bytes(piece.encode(), "big") + 1) % HASH_PRIME
            # The ancestors 1, 2, 4, 8, ... steps back.
            step, level = before, 0
            while True:
                self.above.append(step)
                if level >= len(step.above):
                    break
                step, level = step.above[level], level + 1

    def text(self) -> str:
        pieces, node = [], self
        while node.above:
            pieces.append(node.piece)
            node = node.above[0]
        return "".join(reversed(pieces))


def comes_first(one: Audit, other: Audit) -> bool:
    """Whether the first of two audits of the same rows is less in ASCII order.

    Hashes of the ancestors lead to the end of the common beginning. There both must hang on
    the same node, as the program makes only one node for a text; if they don't, two hashes
    were equal by chance and the search goes on node by node. No audit of the same rows begins
    with another whole one, so the first different pieces decide.
    """
    if one is other:
        return False
    for level in range(len(one.above) - 1, -1, -1):
        if level < len(one.above) and one.above[level].code != other.above[level].code:
            one, other = one.above[level], other.above[level]
    while one.above[0] is not other.above[0]:
        one, other = one.above[0], other.above[0]
    return one.piece < other.piece


@lru_cache(maxsize=None)
def _choices(initial: str, truncated: bool, must_go: bool) -> tuple[tuple[int, int, int, str], ...]:
    """``(end before, end after, cost, letters)``: the best way from each end to each other over one row."""
    best: dict[tuple[str, str], tuple[int, str]] = {(end, end): (DELETE, "D") for end in ENDS}
    for before in () if must_go else ENDS:
        end = before
        for inserts in range(3):
            cost = INSERT * inserts + TRUNCATED * truncated
            options = [(cost, "K", initial)] + [(cost + REROLE, "R", to) for to in ROLES]
            for price, letter, to in options:
                if (end, to) in FOLLOWS:
                    found = (price, "I" * inserts + letter)
                    best[before, to] = min(best.get((before, to), found), found)
            end = "a" if end == "u" else "u"
    return tuple((ENDS.index(a), ENDS.index(b), cost, letters) for (a, b), (cost, letters) in best.items())


def _advance(live: list, choices, suffix: str = "", extra: int = 0) -> list:
    """The cheapest ``(cost, audit)`` per end after one more row or stretch."""
    found: list = [None] * len(ENDS)
    for before, after, cost, letters in choices:
        if live[before] is None:
            continue
        total, audit = live[before][0] + cost + extra, live[before][1]
        old = found[after]
        if (
            old is None
            or total < old[0]
            or total == old[0]
            and (letters < old[2] if audit is old[1] else comes_first(audit, old[1]))
        ):
            found[after] = (total, audit, letters)
    return [x and (x[0], Audit(x[1], x[2] + suffix)) for x in found]


def _finish(live: list) -> tuple[int, str]:
    """The cheapest cost and audit, with what has to be inserted at the end."""
    inserts = {"": 0, "s": 2, "u": 1, "a": 0}
    return min(
        (x[0] + INSERT * inserts[end], x[1].text() + "I" * inserts[end]) for end, x in zip(ENDS, live, strict=True) if x
    )


class Repair:
    """Applies an audit to the rows of a conversation and hashes the repaired text."""

    def __init__(self, audit: str):
        self.audit, self.place, self.last, self.hash = audit, 0, "", hashlib.sha256()

    def _line(self, role: str, text: str) -> None:
        self.hash.update(("\n" * bool(self.last) + f"{role}:{text}").encode("utf-8", "replace"))
        self.last = role[:1]

    def _next_role(self) -> str:
        return ROLES["a" if self.last == "u" else "u"]

    def _insert(self) -> None:
        while self.audit[self.place : self.place + 1] == "I":
            self._line(self._next_role(), "")
            self.place += 1

    def row(self, role: str, text: str, copies: int) -> None:
        self._insert()
        letter = self.audit[self.place]
        if letter != "D":
            self._line(role if letter == "K" else self._next_role(), text)
        self.place += copies

    def digest(self) -> str:
        self._insert()
        return self.hash.hexdigest()


COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")


class Stretch:
    """Consecutive rows of one conversation, what is wrong with them, and their cheapest audits."""

    def __init__(self, starts: tuple[int, ...]):
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first = self.last = None
        self.low = self.high = None
        self.live = {s: [(0, Audit(None, "")) if i == s else None for i in range(len(ENDS))] for s in starts}

    def _meet(self, first: str, last: str, low: int | None, high: int | None) -> None:
        """Account for what lies between the rows so far and the next ones."""
        if self.last is None:
            self.first = first
        elif (self.last, first) not in LEGAL_NEIGHBOURS:
            self.counts["illegal"] += 1
        self.last = last
        if low is not None:
            self.counts["turns"] -= self.high == low
            self.low, self.high = low if self.low is None else self.low, high

    def row(self, turn: int | None, role: str, copies: int, blank: bool, seen: bool, truncated: bool) -> None:
        """Add ``copies`` equal rows."""
        initial = role[:1]
        self._meet(initial, initial, turn, turn)
        must_go = blank or seen
        truncated = truncated and not must_go
        self.counts["turns"] += turn is not None
        self.counts["illegal"] += copies - 1
        self.counts["blank"] += copies * blank
        self.counts["duplicate"] += (copies - 1 + seen) * (not blank)
        self.counts["truncated"] += truncated
        choices = _choices(initial, truncated, must_go)
        for start, live in self.live.items():
            self.live[start] = _advance(live, choices, "D" * (copies - 1), DELETE * (copies - 1))

    def chain(self, row: dict) -> None:
        """Add a stored stretch."""
        if row["last"] is None:
            return
        self._meet(row["first"], row["last"], row["low"], row["high"])
        for name in COUNTS:
            self.counts[name] += row[name]
        choices = [(x["before"], x["after"], x["cost"], x["letters"]) for x in row["audits"]]
        for start, live in self.live.items():
            self.live[start] = _advance(live, choices)

    def stored(self) -> dict:
        audits = [
            {"before": start, "after": end, "cost": x[0], "letters": x[1].text()}
            for start, live in self.live.items()
            for end, x in enumerate(live)
            if x
        ]
        edges = {"first": self.first, "last": self.last, "low": self.low, "high": self.high}
        return {**self.counts, **edges, "audits": audits}

    def result(self) -> dict:
        cost, audit = _finish(self.live[0])
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.counts["turns"]
        return {**{name: self.counts[name] for name in COUNTS[:4]}, "gaps": gaps, "cost": cost, "audit": audit}


def _long(name: str) -> T.StructField:
    return T.StructField(name, T.LongType())


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


RESULT = [*map(_long, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), *map(_text, ("audit", "repaired_sha256"))]
NAMES = [field.name for field in RESULT]
WAY = T.StructType([_long("before"), _long("after"), _long("cost"), _text("letters")])
STRETCH = [_long("turns"), _text("first"), _text("last"), _long("low"), _long("high"), T.StructField("audits", T.ArrayType(WAY))]
#: Sorts the rows of a conversation; missing turns come first, and rows of one turn by role and text.
ORDER = ["conv_id", "turn", "role", "text"]


def _judged(rows: DataFrame) -> DataFrame:
    """Equal rows of a turn as one with ``copies``, and whether they are blank, seen before or truncated."""
    rows = rows.groupBy(ORDER).agg(F.sum("copies").cast("long").alias("copies"))
    digest = F.sha2(F.col("text"), 256)
    keys = {"_conv": F.col("conv_id"), "_role": F.col("role"), "_digest": digest}
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    met = rows.where("copies > 0").groupBy(*(c.alias(k) for k, c in keys.items())).agg(F.min(place).alias("_met"))
    same = [F.col("conv_id").eqNullSafe(F.col("_conv")), F.col("role") == F.col("_role"), digest == F.col("_digest")]
    bare = F.rtrim("text", F.lit(BLANKS))
    return rows.join(met, same, "left").select(
        *ORDER,
        "copies",
        (bare == "").alias("blank"),
        F.coalesce(place > F.col("_met"), F.lit(False)).alias("seen"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows in order, each with whether it starts another conversation."""
    none = last = object()
    for batch in batches:
        for row in batch.to_pylist():
            yield last is none or row["conv_id"] != last, row
            last = row["conv_id"]


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held: list[dict] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 1 + len(row.get("audit") or "") // 1000 + sum(len(x["letters"]) for x in row.get("audits") or ()) // 1000
        if size > 2000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _solve(rows: Iterator[tuple[bool, dict]]) -> Iterator[dict]:
    """Finished conversations, and stretches of those that other partitions or stretches may share."""
    held: list[dict] = []
    # The first and last conversation of a partition may have rows in the ones beside it.
    shared, place, chars = True, TaskContext.get().partitionId() << 32, 0

    def solved(shared: bool) -> dict:
        stretch = Stretch(tuple(range(len(ENDS))) if shared else (0,))
        live = [r for r in held if r["copies"]]
        for r in live:
            stretch.row(r["turn"], r["role"], r["copies"], r["blank"], r["seen"], r["truncated"])
        known = {"conv_id": held[0]["conv_id"], "place": place}
        if shared:
            return {**known, **stretch.stored()}
        out = stretch.result()
        repair = Repair(out["audit"])
        for r in live:
            repair.row(r["role"], r["text"], r["copies"])
        return {**known, **out, "repaired_sha256": repair.digest()}

    for starts, row in rows:
        if held and (starts or len(held) >= STRETCH_ROWS or chars >= STRETCH_CHARS):
            yield solved(shared or not starts)
            shared, held, place, chars = not starts, [], place + 1, 0
        held.append(row)
        chars += len(row["text"])
    if held:
        yield solved(True)


def _chain(rows: Iterator[tuple[bool, dict]]) -> Iterator[dict]:
    """One row per conversation from its stretches in order."""
    stretch, conv_id = None, None
    for starts, row in rows:
        if starts:
            if stretch:
                yield {"conv_id": conv_id, **stretch.result()}
            stretch, conv_id = Stretch((0,)), row["conv_id"]
        stretch.chain(row)
    if stretch:
        yield {"conv_id": conv_id, **stretch.result()}


def _hash(rows: Iterator[tuple[bool, dict]]) -> Iterator[dict]:
    """Add the repaired hash to each result, which comes before the rows of its conversation."""
    found, repair = None, None
    for starts, row in rows:
        if starts:
            if found:
                yield {**found, "repaired_sha256": repair.digest()}
            found, repair = {name: row[name] for name in ("conv_id", *NAMES[:-1])}, Repair(row["audit"])
        elif row["copies"]:
            repair.row(row["role"], row["text"], row["copies"])
    if found:
        yield {**found, "repaired_sha256": repair.digest()}


def _mapped(df: DataFrame, work, fields: list[T.StructField]) -> DataFrame:
    schema = T.StructType([df.schema["conv_id"], *fields])
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _batches(work(_runs(batches)), arrow), schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest audit and hash of the repaired text per conversation.

    ``rows`` has ``conv_id, turn, role, text, copies``; rows with ``copies`` 0 count as absent,
    though their conversation is returned. Further columns are ignored. Roles and texts must
    not be NULL; a NULL turn comes first and a NULL ``conv_id`` is a conversation like any
    other. Rows of the same turn are taken by role and text, and repeated rows as duplicates.
    A conversation without rows has zeros, an empty audit and the hash of an empty text. An
    empty table gives no rows.

    Rows are sorted over the cluster, so that a task holds one stretch of a conversation at a
    time. Only the hash of the repaired text, which has no parallel form, reads a conversation
    that spans partitions in one stream, without holding it.
    """
    judged = written(_judged(rows), "conversations")
    dealt = judged.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
    solved = written(_mapped(dealt.sortWithinPartitions(*ORDER), _solve, [_long("place"), *RESULT, *STRETCH]), "conversations")
    whole = solved.where("audit IS NOT NULL").select("conv_id", *NAMES)
    shared = solved.where("audit IS NULL").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    chained = written(_mapped(shared, _chain, RESULT), "conversations")
    keys = chained.select(F.col("conv_id").alias("_chained"))
    texts = judged.join(keys, F.col("conv_id").eqNullSafe(F.col("_chained")), "left_semi").select(*ORDER, "copies")
    streams = chained.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    # Results have no copies and so come before the rows.
    ordered = streams.sortWithinPartitions("conv_id", F.col("copies").isNotNull(), *ORDER[1:])
    return whole.unionByName(_mapped(ordered, _hash, RESULT))
