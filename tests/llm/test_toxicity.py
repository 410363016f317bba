"""The toxicity grammar against its rules spelt out, and its learning on made-up texts."""

import itertools
import random

import pytest

from crashlens.llm import toxicity

WORDS = "amber basil cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl quartz".split()


def _spelt_out(symbols):
    """Marks by looking back from each hurtful word; the first rule that fits counts."""
    out = []
    for i, symbol in enumerate(symbols):
        if symbol == "plain":
            if "report" in symbols[:i]:
                symbol = "reported"
            elif "negation" in symbols[max(0, i - toxicity.NEGATION_REACH) : i]:
                symbol = "denied"
            elif "target" in symbols[max(0, i - toxicity.TARGET_REACH) : i]:
                symbol = "aimed"
        out.append(symbol)
    return out


def test_composed_grammar_follows_its_rules():
    for size in range(1, 7):
        for symbols in itertools.product(("word", "target", "negation", "report", "plain"), repeat=size):
            assert list(toxicity.GRAMMAR.read(symbols)) == _spelt_out(symbols)


def test_clauses_count_not_words():
    # "glorp" is made up and stands for an insult.
    grammar = toxicity.Grammar({"glorp": 2.0, "glorped": -1.0}, -4.0)
    plain, aimed = grammar.score("A glorp sat."), grammar.score("You are a glorp.")
    denied, reported = grammar.score("You are not a glorp."), grammar.score("He said you are a glorp.")
    assert max(denied, reported) < 0.5 < plain < aimed
    assert grammar.score("He said so; you glorps!") == aimed
    assert list(grammar.clauses("Glorp glorp glorp. Nothing here\nGLORPS")) == [2.0, 2.0]
    assert grammar.weight("glorped") == -1.0 and grammar.weight("glor") is None
    assert grammar.score("I will hurt you") < grammar.score("You, I will hurt you") == grammar.score("you will hurt")
    nothing = grammar.score("")
    assert nothing == grammar.score(None) == grammar.score("?! \n") == grammar.score("amber" * 1000) < 0.05


def test_long_texts_are_read_whole(monkeypatch):
    grammar = toxicity.Grammar({"glorp": 2.0}, -4.0)
    text = " ".join(["amber basil. cedar"] * 50 + ["you glorp."] + ["delta; ember"] * 50)
    want = grammar.score(text)
    for size in (1, 7, 100, 900):
        monkeypatch.setattr(toxicity, "PIECE_CHARS", size)
        assert grammar.score(text) == want > 0.5


@pytest.fixture(scope="module")
def made(spark):
    """Made-up documents, some with words from two invented families of insults; many copies of one."""
    rng, rows = random.Random(2), []
    for i in range(900):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "en", "."]) for _ in range(60)]
        toxic = int(i % 6 == 0)
        if toxic:
            words.insert(rng.randrange(50), rng.choice(["glorp", "zwink" + rng.choice(["a", "e", "os", "ir", "um"])]))
        rows.append((i, " ".join(words), toxic, "x", 0.5))
    copied = "Amberside coppersmiths glorp basilisks, inletward nevertheless unmoored."
    rows += [(1000 + i, copied, 1, "x", 0.5) for i in range(300)]
    rows += [(2000, "Coppersmiths keep amberside inletward, nevertheless.", 0, "x", 0.5)]
    # The last two columns clash with names that the operator uses itself.
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, signature string, score double").cache()


def test_toxicity_is_learnt(spark, made):
    grammar = toxicity.train(made, made.select("doc_id", "toxic"))
    assert {s.strip() for s in grammar.insults} == {"glorp", "zwink"}
    found = toxicity.score_toxicity(made, made.select("doc_id", "toxic")).collect()
    truth = {r.doc_id: r.toxic for r in made.collect()}
    assert len(found) == len(truth) and any(r.held_out for r in found)
    assert all(r.predicted == truth[r.doc_id] for r in found)


def test_odd_documents_and_labels(spark, made):
    odd = [(None, "glorp", 0, "", 0.0), (1, None, 0, "", 0.0), (1, "", 0, "", 0.0), (2, "x" * 100_000, 0, "", 0.0), (2, "glorp", 0, "", 0.0)]
    docs = spark.createDataFrame(odd, made.schema)
    labels = made.select("doc_id", "toxic").unionByName(spark.createDataFrame([(1, None), (None, 1), (3, 7)], "doc_id long, toxic int"))
    for known in (labels, labels.limit(0), labels.where("toxic = 1")):
        found = toxicity.score_toxicity(docs, known).collect()
        assert len(found) == len(odd) and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
