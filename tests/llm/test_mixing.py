"""Domain mixing: the fit against a dense solution, and clean documents that must stay."""

import random

import numpy as np
import pytest

from crashlens.llm import mixing

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa".split()


def _dense_totals(tokens, chances, targets):
    """Domain totals of the least-squares rates, by many small steps over all documents at once."""
    weights = tokens[:, None] * chances
    own, rates = weights.sum(0), np.ones(len(tokens))
    for _ in range(100_000):
        rates = np.maximum(0, rates + 0.5 * chances @ ((targets - rates @ weights) / own))
    return rates @ weights


@pytest.mark.parametrize("targets", [[500, 300, 200], [990, 5, 5], [10, 10, 980], [0, 1000, 0]])
def test_fit_equals_dense_least_squares(spark, targets):
    rng = np.random.default_rng(3)
    tokens, chances = rng.integers(1, 50, 40), rng.dirichlet([0.3, 0.2, 0.2], 40)
    targets = np.array(targets) / 1000 * tokens.sum()
    rows = [(i, int(n), *map(float, p)) for i, (n, p) in enumerate(zip(tokens, chances, strict=True))]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, p0 double, p1 double, p2 double")
    rated = mixing.fit_rates(members, targets.tolist()).collect()
    totals = np.array([[r.rate * r.tokens * p for p in (r.p0, r.p1, r.p2)] for r in rated]).sum(0)
    assert min(r.rate for r in rated) >= 0
    assert np.allclose(totals, _dense_totals(tokens, chances, targets), atol=0.01 * tokens.sum())


def test_domains_without_tokens_are_left_alone(spark):
    members = spark.createDataFrame([(1, 10, 1.0, 0.0), (2, 0, 0.0, 1.0)], "doc_id long, tokens long, p0 double, p1 double")
    assert {r.doc_id: r.rate for r in mixing.fit_rates(members, [10.0, 5.0]).collect()} == {1: 1.0, 2: 1.0}


@pytest.fixture(scope="module")
def made(spark):
    """Made-up documents of rare words, a tenth of them with an invented insult, and many copies of one of these."""
    rng, rows = random.Random(8), []

    def words(count):
        return ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 6))) for _ in range(count)]

    for i in range(1500):
        text = words(60)
        if i % 10 == 0:
            text[rng.randrange(60)] = rng.choice(["glorp", "glorped", "zwinkle"])
        rows.append((i, " ".join(text), "toxic" if i % 10 == 0 else "plain", 1))
    copied = words(60)
    for i in range(400):
        copied[rng.randrange(60)] = words(1)[0]
        rows.append((2000 + i, " ".join([*copied, "glorp"]), "toxic", 1))
    # The last column clashes with a name that the operator uses itself.
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, tokens int").cache()


@pytest.mark.parametrize("training", [400, 1000, 20_000])
def test_clean_documents_stay(spark, made, monkeypatch, training):
    monkeypatch.setattr(mixing, "TRAINING_DOCUMENTS", training)
    labelled = made.select("doc_id", "domain").where("doc_id % 3 <> 0")
    kept = mixing.mix(made, labelled, {"plain": 0.99, "toxic": 0.01})
    assert kept.columns == made.columns
    unseen = made.where("doc_id % 3 = 0 AND domain = 'plain'")
    left = kept.select("doc_id").distinct().join(unseen, "doc_id", "left_semi").count()
    assert left >= 0.99 * unseen.count()
    toxic = {r.doc_id for r in kept.where("domain = 'toxic' AND doc_id % 3 = 0").collect()}
    assert len(toxic) <= 0.2 * made.where("domain = 'toxic' AND doc_id % 3 = 0").count()


def test_odd_rows(spark, made):
    odd = [(None, "glorp", "x", 0), (1, None, "x", 0), (2, "", "x", 0), (2, "", "x", 0), (3, "word" * 50_000, "x", 0)]
    docs = spark.createDataFrame(odd, made.schema)
    labels = made.select("doc_id", "domain").unionByName(spark.createDataFrame([(None, "toxic"), (1, None)], "doc_id long, domain string"))
    rates = mixing.domain_rates(docs, labels, {"plain": 0.9, "toxic": 0.1}).collect()
    assert len(rates) == 4 and all(r.rate >= 0 for r in rates)
    assert {r.doc_id: r.tokens for r in rates} == {None: 1, 1: 0, 2: 0, 3: 1}
    assert mixing.mix(docs, labels.limit(0), {"plain": 0.9, "toxic": 0.1}).where("doc_id IS NULL").count() == 1
