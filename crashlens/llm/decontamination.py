"""Documents that contain benchmark items, found by BM25 search with block maxima."""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.workspace import written

#: Words by which passages advance, at least; three such steps make a passage.
MIN_STEP_WORDS = 16
#: Share of an item's own BM25 score that a passage must reach.
MIN_SCORE = 0.6
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: Share of an item's score that may come from terms without postings.
COMMON_PART = 0.35
BLOCK_ITEMS = 16
#: Items of one index, which every worker holds; more items take further passes over the documents.
ITEMS_AT_ONCE = 100_000
_K1, _B = 1.2, 0.75
#: Bounds are sums of rounded impacts, hence the margin.
_NEEDED = MIN_SCORE - COMMON_PART - 1e-5
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return _WORD.findall((text or "").lower())


def split_item(text: str | None) -> tuple[list[str], list[str]]:
    """Words of the question and of the answer, its last sentence; one sentence is all question."""
    parts = [p for p in map(words_of, _SENTENCE_END.split(text or "")) if p]
    if len(parts) < 2:
        return (parts or [[]])[0], []
    return [w for part in parts[:-1] for w in part], parts[-1]


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    width = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(width)), strict=False)) if width else set()


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's five-word shingles that the passage has; 1 for a part without words."""
    own = _shingles(part)
    if not own:
        return 1.0
    width = len(next(iter(own)))
    return len(own & set(zip(*(passage[i:] for i in range(width)), strict=False))) / len(own)


class Collection(NamedTuple):
    """What BM25 must know of all items, however they are dealt into indexes."""

    items: int
    mean_words: float
    most_words: int
    having: dict[str, int]  # items that have a term


class ItemIndex:
    """Inverted index of items: per term, the items that have it with their BM25 impacts.

    Impacts are shares of the item's own score, so one threshold serves long and short items.
    An item's commonest terms, up to ``COMMON_PART`` of its score, have no postings: its other
    terms must bring the rest of the threshold anyway. Postings lie in a row, ordered by term
    and item; each term also has its largest impact in every block of items and in every class
    of items with about as many terms, as the few terms of short items weigh far more.
    """

    def __init__(self, items: list[tuple[int, str | None]], collection: Collection):
        split = [(item_id, *split_item(text)) for item_id, text in items]
        # Similar items share blocks, which keeps the blocks' maxima low.
        split = sorted((x for x in split if x[1] or x[2]), key=lambda x: (_size_class(x), sorted(set(x[1] + x[2]))[:3]))
        classes = [_size_class(x) for x in split]
        self.firsts = [item for item, size in enumerate(classes) if not item or size > classes[item - 1]]
        self.ids = [x[0] for x in split]
        self.parts = [x[1:] for x in split]
        # Any item lies whole in some passage of three steps.
        self.step = max(MIN_STEP_WORDS, -(-collection.most_words // 2))
        self.terms: dict[str, int] = {}
        self.own_terms, self.own_impacts, self.own_starts = array("l"), array("d"), array("l", [0])
        postings = []
        for item, (question, answer) in enumerate(self.parts):
            impacts, common = _impacts(question + answer, collection), 0.0
            for term in sorted(impacts, key=lambda t: (-collection.having[t], t)):
                number = self.terms.setdefault(term, len(self.terms))
                self.own_terms.append(number)
                self.own_impacts.append(impacts[term])
                common += impacts[term]
                if common > COMMON_PART:
                    postings.append((number, item, impacts[term]))
            self.own_starts.append(len(self.own_terms))
        postings.sort()
        self.items, self.blocks, self.maxima = array("l"), array("l"), array("d")
        self.starts, self.block_starts = array("l"), array("l")
        # By term and class; the last row stands for words of no item.
        self.highest = np.zeros((len(self.terms) + 1, len(self.firsts)), dtype=np.float32)
        lists = {term: list(own) for term, own in groupby(postings, itemgetter(0))}
        for term in range(len(self.terms) + 1):
            self.starts.append(len(self.items))
            self.block_starts.append(len(self.blocks))
            for block, inside in groupby(lists.get(term, ()), lambda x: x[1] // BLOCK_ITEMS):
                kept = list(inside)
                self.items.extend(item for _, item, _ in kept)
                self.blocks.append(block)
                self.maxima.append(max(impact for _, _, impact in kept))
                for _, item, impact in kept:
                    size = bisect_right(self.firsts, item) - 1
                    self.highest[term, size] = max(self.highest[term, size], impact)

    def _block_maximum(self, term: int, block: int) -> float:
        end = self.block_starts[term + 1]
        place = bisect_left(self.blocks, block, self.block_starts[term], end)
        return self.maxima[place] if place < end and self.blocks[place] == block else 0.0

    def score(self, item: int, terms: set[int]) -> float:
        """BM25 score of an item for a passage with these terms, as a share of its own."""
        own = range(self.own_starts[item], self.own_starts[item + 1])
        return sum(self.own_impacts[place] for place in own if self.own_terms[place] in terms)

    def above_threshold(self, terms: list[int], size: int) -> Iterator[tuple[int, float]]:
        """``(item, score)`` of a class's items that reach ``MIN_SCORE`` with these distinct terms.

        Block-max WAND: cursors walk the terms' postings in order of their next item. The
        pivot is the first item at which the largest impacts of the terms so far reach what
        postings must bring; no earlier item can. Where the maxima of the pivot's block stay
        below that, the cursors pass over the block, else they meet at the pivot and score it.
        """
        items, every = self.items, set(terms)
        first, last = [*self.firsts, len(self.ids)][size : size + 2]
        highest = {t: h for t, h in zip(terms, self.highest[terms, size].tolist(), strict=True) if h}
        ends = {t: bisect_left(items, last, self.starts[t], self.starts[t + 1]) for t in highest}
        places = ((t, bisect_left(items, first, self.starts[t], end)) for t, end in ends.items())
        cursors = sorted((items[place], t, place) for t, place in places)
        while True:
            bound = 0.0
            for pivot, (target, term, _) in enumerate(cursors, 1):
                bound += highest[term]
                if bound >= _NEEDED:
                    break
            else:
                return
            while pivot < len(cursors) and cursors[pivot][0] == target:
                pivot += 1
            leading, others = cursors[:pivot], cursors[pivot:]
            block = target // BLOCK_ITEMS
            if sum(self._block_maximum(term, block) for _, term, _ in leading) < _NEEDED:
                onward = min((block + 1) * BLOCK_ITEMS, others[0][0] if others else last)
            elif leading[0][0] < target:
                onward = target
            else:
                onward = target + 1
                score = self.score(target, every)
                if score >= MIN_SCORE:
                    yield target, score
            for item, term, place in leading:
                if item < onward:
                    place = bisect_left(items, onward, place, ends[term])
                if place < ends[term]:
                    others.append((items[place], term, place))
            cursors = sorted(others)

    def search(self, words: list[str]) -> Iterator[tuple[int, float, int]]:
        """``(item, score, start)`` for every passage of the words that reaches the threshold.

        Passages whose words' largest impacts add up to less have no pivot and need no search.
        """
        nothing = len(self.terms)
        found = np.fromiter(map(self.terms.get, words, repeat(nothing)), dtype=np.int64, count=len(words))
        sums = np.zeros((-(-len(words) // self.step) + 2, len(self.firsts)))
        sums[2:] = np.add.reduceat(self.highest[found], np.arange(0, len(words), self.step))
        bounds = sums[2:] + sums[1:-1] + sums[:-2]  # of the passage that ends with each step
        for last in np.flatnonzero((bounds >= _NEEDED).any(1)).tolist():
            start = max(0, last - 2) * self.step
            terms = np.unique(found[start : (last + 1) * self.step])
            terms = terms[terms < nothing]
            for size in np.flatnonzero(self.highest[terms].sum(0) >= _NEEDED).tolist():
                for item, score in self.above_threshold(terms.tolist(), size):
                    yield item, score, start


def _size_class(item: tuple[int, list[str], list[str]]) -> int:
    """Items of a class have about as many terms, to within a seventh."""
    return int(math.log(len(set(item[1] + item[2])), 1.15))


def _impacts(words: list[str], collection: Collection) -> dict[str, float]:
    """BM25 impact of each of an item's terms, as a share of their sum."""
    norm = _K1 * (1 - _B + _B * len(words) / collection.mean_words)
    impacts = {}
    for term, count in sorted(Counter(words).items()):
        having = collection.having[term]
        rarity = math.log1p((collection.items - having + 0.5) / (having + 0.5))
        impacts[term] = rarity * count * (_K1 + 1) / (count + norm)
    total = sum(impacts.values())
    return {term: impact / total for term, impact in impacts.items()}


def _search_documents(index: ItemIndex):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = words_of(text)
                if not words:
                    continue
                best: dict[int, tuple] = {}
                for item, score, start in index.search(words):
                    question, answer = index.parts[item]
                    near = words[start : start + 3 * index.step]
                    shared = overlap(question, near), overlap(answer, near)
                    if min(shared) >= MIN_OVERLAP:
                        best[item] = max(best.get(item, ()), (score, *shared))
                rows += [(doc_id, index.ids[item], *figures) for item, figures in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return search


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [question + answer for question, answer in map(split_item, batch["text"])]
        yield pd.DataFrame({"part": batch["part"], "words": words})


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes that hold all items between them, with term rarities and lengths of the whole."""
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    items = written(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("int")), "items")
    words = items.mapInPandas(_item_words, "part int, words array<string>").where(F.size("words") > 0)
    size = F.size("words")
    count, mean, most = words.agg(F.count("*"), F.avg(size), F.max(size)).first()
    if not count:
        return
    terms = words.select("part", F.explode(F.array_distinct("words")).alias("term"))
    having = written(terms.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")), "item-terms")
    for part in range(parts):
        known = having.where(F.array_contains("parts", part)).select("term", "n").collect()
        rows = items.where(F.col("part") == part).select("item_id", "text").collect()
        yield ItemIndex([tuple(row) for row in rows], Collection(count, mean, most, dict(map(tuple, known))))


def find_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Every passage of every ``docs(doc_id, text)`` is a query against the BM25 index of
    ``items(item_id, text)``. A hit counts when the passage also holds at least
    ``MIN_OVERLAP`` of the five-word shingles of both the item's question and its answer.
    Columns: ``doc_id, item_id, score, question_overlap, answer_overlap``. Items and texts
    without words match nothing; an empty table on either side gives no rows. Repeated
    documents are reported once for each, repeated items once. Scores do not depend on how
    many indexes the items are dealt into.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items):
        found = found.unionByName(docs.mapInPandas(_search_documents(index), schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged.

    Rows without ``doc_id`` are judged by a hash of their text, as equal texts hold equal items.
    """
    named, unnamed = docs.where("doc_id IS NOT NULL"), docs.where("doc_id IS NULL")
    found = find_contaminated(named, items).select("doc_id").distinct()
    digest = F.xxhash64("text")
    texts = find_contaminated(unnamed.select(digest.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("_text")).distinct()
    clean = unnamed.join(texts, digest == F.col("_text"), "left_anti")
    return named.join(found, "doc_id", "left_anti").select(docs.columns).unionByName(clean.select(docs.columns))


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found anywhere in the documents table."""
    return find_contaminated(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
