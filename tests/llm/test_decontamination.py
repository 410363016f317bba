"""Search for benchmark items, against scoring every item for every passage."""

import math
import random
from collections import Counter

import pytest

from crashlens.llm import decontamination as dc

RNG = random.Random(5)
#: Made-up words; the first ones are common.
WORDS = [f"w{i}" for i in range(300)]
WEIGHTS = [1 / (i + 1) for i in range(300)]


def _sentence(words):
    return " ".join(RNG.choices(WORDS, WEIGHTS, k=words)) + "."


@pytest.fixture(scope="module")
def made():
    items = [(i, " ".join(_sentence(RNG.choice([1, 4, 9, 20])) for _ in range(1 + i % 3))) for i in range(150)]
    items += [(500, None), (501, ""), (502, "?!"), (3, items[3][1]), (None, items[7][1]), (503, items[9][1])]
    texts = [f"{_sentence(70)} {items[i * 5][1]} {_sentence(90)}" for i in range(25)]
    # Half an item, a shuffled one and an answer without its question.
    texts += [items[8][1][:40], " ".join(RNG.sample(items[11][1].split(), len(items[11][1].split()))), items[14][1].split(". ")[-1]]
    return items, [*enumerate(texts), (90, None), (91, ""), (None, texts[0]), (1, texts[1]), (92, "other " * 5000)]


def _by_brute_force(items, docs):
    """Every distinct item scored for every passage, term by term."""
    split = {item: dc.split_item(item[1]) for item in set(items)}
    split = {item: (q, a) for item, (q, a) in split.items() if q or a}
    having = Counter(term for q, a in split.values() for term in set(q + a))
    mean = sum(len(q + a) for q, a in split.values()) / len(split)
    step = max(dc.MIN_STEP_WORDS, math.ceil(max(len(q + a) for q, a in split.values()) / 2))
    found = Counter()
    for doc_id, text in docs:
        words = dc.words_of(text)
        passages = [words[max(0, end - 3 * step) : end] for end in range(step, len(words) + step, step)]
        for (item_id, _), (question, answer) in split.items():
            counts = Counter(question + answer)
            impacts = {
                term: math.log(1 + (len(split) - having[term] + 0.5) / (having[term] + 0.5))
                * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(question + answer) / mean))
                for term, n in counts.items()
            }
            scores = [
                sum(impacts[term] for term in impacts.keys() & set(passage)) / sum(impacts.values())
                for passage in passages
                if min(dc.overlap(question, passage), dc.overlap(answer, passage)) >= dc.MIN_OVERLAP
            ]
            if scores and max(scores) >= dc.MIN_SCORE:
                found[doc_id, item_id, round(max(scores), 6)] += 1
    return found


@pytest.mark.parametrize("at_once", [1000, 40])
def test_equals_scoring_every_item(spark, made, monkeypatch, at_once):
    items, docs = made
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", at_once)
    found = dc.find_contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = Counter((r.doc_id, r.item_id, round(r.score, 6)) for r in found.collect())
    assert got == _by_brute_force(items, docs) and len(got) > 30


def test_clashing_columns_and_long_items(spark):
    long_item = " ".join(f"term{i}" for i in range(3000)) + ". The end of it."
    items = spark.createDataFrame([(1, long_item, "x")], "item_id long, text string, doc_id string")
    docs = spark.createDataFrame([(1, 7, "few words"), (2, 8, f"before {long_item}")], "doc_id long, item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in dc.find_contaminated(docs, items).collect()] == [(2, 1)]
    assert [r.item_id for r in dc.drop_contaminated(docs, items).collect()] == [7]
