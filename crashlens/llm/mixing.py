"""Document rates that bring a corpus to wanted token totals per domain, with soft membership."""

from __future__ import annotations

from functools import reduce
from math import log
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.workspace import written

#: Letters of a word that count, so that its forms and compounds are one term.
STEM = 5
#: Labelled documents the classifier learns from, at most.
TRAINING_DOCUMENTS = 20_000
#: A term tells a domain if it raises its odds this many times and hardly does so by chance.
TELLING_LIFT = 5.0
#: Occurrences of telling terms that are told apart.
COUNTED = 3
#: A domain's probability below this is within the noise of labels and counts as zero.
NOISE = 0.05
MAX_STEPS = 200
#: Part of all tokens that a domain's total may miss.
TOLERANCE = 1e-5
#: Share of the mixed tokens that each domain should supply.
TARGET_SHARES = {"plain": 0.95, "junk": 0.04, "toxic": 0.01}


def _words(docs: DataFrame, *columns: str) -> DataFrame:
    """One row per word of each text, symbols apart from letters; an empty one for empty texts."""
    spaced = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"([^\p{L}\s]+)", " $1 ")
    return docs.select(*columns, F.explode(F.split(spaced, r"\s+")).alias("word"))


def _term() -> Column:
    return F.left("word", F.lit(STEM)).alias("term")


def _evidence(with_term: Column, every: Column, share: float) -> Column:
    """Log-likelihood ratio for a domain having more of a term's texts than its share."""
    rest = every - with_term
    outside = F.when(rest > 0, rest * F.log(rest / every / max(1e-9, 1 - share))).otherwise(0.0)
    return F.when(with_term > share * every, with_term * F.log(with_term / every / max(1e-9, share)) + outside).otherwise(0.0)


def telling_terms(docs: DataFrame, sample: DataFrame, domains: list[str]) -> DataFrame:
    """``(term, place, lift)``: terms that tell the domain at ``place``, and by how much they raise its log-odds.

    Terms are counted once per text, and copies of a text, changed in a few words or not, as
    one text: the least hash of its long words is mostly the same in all of them. Otherwise
    every word of a text with many copies would tell its domain.
    """
    words = written(_words(docs.select("doc_id", "text").join(sample, "doc_id"), "doc_id", "domain"), "mixing")
    long_word = F.when(F.length("word") >= 8, F.xxhash64("word"))
    copies = words.groupBy("doc_id").agg(F.coalesce(F.min(long_word), F.xxhash64("doc_id")).alias("copy_of"))
    of_text = words.where("word != ''").select("doc_id", "domain", _term()).distinct().join(copies, "doc_id")
    counts = [F.count_if(F.col("domain") == d).alias(f"c{i}") for i, d in enumerate(domains)]
    texts = words.select("doc_id", "domain").distinct().join(copies, "doc_id").select("copy_of", "domain").distinct()
    totals = texts.agg(*counts).first()
    terms = written(of_text.select("copy_of", "domain", "term").distinct().groupBy("term").agg(*counts), "mixing")
    least, every = log(100 * (1 + terms.count())), reduce(add, [F.col(f"c{i}") for i in range(len(domains))])
    told = []
    for i in range(len(domains)):
        share, here = totals[i] / max(1, sum(totals)), F.col(f"c{i}")
        lift = F.log((here + 0.5) / (every - here + 0.5)) - log((totals[i] + 0.5) / (sum(totals) - totals[i] + 0.5))
        tells = (_evidence(here, every, share) >= least) & (lift >= log(TELLING_LIFT))
        told.append(F.when(tells, F.struct(lift.alias("lift"), F.lit(i).alias("place"))))
    best = F.array_max(F.array(*told)).alias("best")
    return written(terms.select("term", best).where("best IS NOT NULL").select("term", "best.place", "best.lift"), "mixing")


def _cells(docs: DataFrame, telling: DataFrame, domains: list[str]) -> DataFrame:
    """``(doc_id, tokens, cell)``; 0 is a text without telling terms.

    Other cells name the domain of the text's most telling term and how many such terms it has.
    """
    places = range(len(domains))
    found = (
        _words(docs, "doc_id")
        .withColumn("term", _term())
        .join(F.broadcast(telling), "term", "left")
        .groupBy("doc_id")
        .agg(
            F.count_if(F.col("word") != "").alias("tokens"),
            F.max_by("place", "lift").alias("place"),
            *(F.count_if(F.col("place") == i).alias(f"n{i}") for i in places),
        )
    )
    count = F.get(F.array(*(F.col(f"n{i}") for i in places)), F.col("place"))
    cell = F.col("place") * COUNTED + F.least(count, F.lit(COUNTED))
    return found.select("doc_id", "tokens", F.coalesce(cell, F.lit(0)).cast("int").alias("cell"))


def classify_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``(doc_id, tokens, p0, p1, ...)``: each document's size and its probability of each domain.

    Learns from ``labelled(doc_id, domain)``, from the ``TRAINING_DOCUMENTS`` ids that come
    first by hash. Four fifths of them tell which terms matter. The rest, which those terms
    have not seen, tell how likely each domain is for a text with one, two or more of them, or
    none. A labelled document belongs to its own domain alone. Documents without terms count as texts without telling ones. Rows with the same
    ``doc_id`` are one document.
    """
    known = labelled.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sample = written(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS), "mixing")
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(5)) == 0
    telling = telling_terms(docs, F.broadcast(sample.where(~aside)), domains)
    cells = written(_cells(docs, telling, domains), "mixing")
    seen = cells.join(F.broadcast(sample.where(aside)), "doc_id").groupBy("cell", "domain").count().collect()
    counts = np.zeros((1 + len(domains) * COUNTED, len(domains)))
    for row in seen:
        counts[row["cell"], domains.index(row["domain"])] += row["count"]
    # One more text of the domain that the cell names, or of the usual mixture.
    counts[0] += (counts.sum(0) + 1) / (counts.sum() + len(domains))
    for cell in range(1, len(counts)):
        counts[cell, (cell - 1) // COUNTED] += 1
    chances = counts / counts.sum(1, keepdims=True)
    chances[chances < NOISE] = 0
    chances /= chances.sum(1, keepdims=True)
    of_domain = [
        F.when(F.col("domain").isNotNull(), (F.col("domain") == d).cast("double"))
        .otherwise(F.get(F.array(*map(F.lit, chances[:, i].tolist())), F.col("cell")))
        .alias(f"p{i}")
        for i, d in enumerate(domains)
    ]
    return cells.join(known, "doc_id", "left").select("doc_id", "tokens", *of_domain)


def _rate(pull: np.ndarray) -> Column:
    """A document's rate: one and what its domains pull it up or down, projected to zero or more."""
    return F.greatest(F.lit(0.0), F.lit(1.0) + reduce(add, [F.col(f"p{i}") * float(x) for i, x in enumerate(pull)]))


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """Add ``rate``: how often to take each document so that expected domain totals meet ``targets``.

    Least squares by projected gradients over the rates of all documents, which start at one.
    A document's gradient is the total still missing per domain, weighted by its probabilities
    and divided by the domain's own total, which keeps every step short enough; steps in the
    same direction gather momentum. Documents with the same probabilities have the same rate
    and count as one, and only sums per domain reach the driver. Totals that no rates can meet
    are approached until they hardly change. Domains without tokens are left as they are.
    """
    places, want = range(len(targets)), np.array(targets, dtype=float)
    alike = written(members.groupBy(*(f"p{i}" for i in places)).agg(F.sum("tokens").alias("tokens")), "mixing")
    totals = [F.coalesce(F.sum(F.col("tokens") * F.col(f"p{i}") * F.col("rate")), F.lit(0.0)) for i in places]
    pull, ahead, run, own, last = np.zeros(len(want)), np.zeros(len(want)), 0, None, None
    allowed = TOLERANCE * max(1.0, want.sum())
    for _ in range(MAX_STEPS):
        found = np.array(alike.withColumn("rate", _rate(ahead)).agg(*totals).first(), dtype=float)
        own = found if own is None else own
        missing = np.where(own > 0, want - found, 0.0)
        if (np.abs(missing) <= allowed).all() or last is not None and (np.abs(found - last) <= allowed / 10).all():
            break
        step = ahead + missing / np.where(own > 0, own, 1.0) - pull
        run = run + 1 if missing @ step >= 0 else 1
        pull, ahead, last = pull + step, pull + step + (run - 1) / (run + 2) * step, found
    return members.withColumn("rate", _rate(ahead))


def domain_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """``(doc_id, tokens, domain probabilities, rate)``, one row per document.

    ``shares`` gives each domain's part of the mixed tokens, of which there are as many as
    before (words count as tokens). Targets that the documents cannot meet are approached.
    Empty and NULL texts have no tokens. An empty table gives no rows.
    """
    shares = shares or TARGET_SHARES
    domains = list(shares)
    members = written(classify_domains(docs, labelled, domains), "mixing")
    total = members.agg(F.sum("tokens")).first()[0] or 0
    rated = fit_rates(members, [total * shares[d] / sum(shares.values()) for d in domains])
    names = [F.col(f"p{i}").alias(f"p_{d}") for i, d in enumerate(domains)]
    return rated.select("doc_id", "tokens", *names, "rate")


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs``, each as many times as its rate says, columns unchanged.

    A rate's whole part gives sure copies; the rest is the chance of one more, drawn from a
    hash of ``doc_id`` so that runs repeat. Rows without ``doc_id`` stay once.
    """
    rates = domain_rates(docs, labelled, shares).select(F.col("doc_id").alias("_rated"), F.col("rate").alias("_rate"))
    draw = F.pmod(F.xxhash64("_rated", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    copies = F.coalesce(F.floor(F.col("_rate") + draw), F.lit(1)).cast("int")
    taken = docs.join(rates, docs["doc_id"] == rates["_rated"], "left").withColumn("_copies", copies).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def domains_of_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` from quality and toxicity labels: junk, toxic or plain text."""
    domain = F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "plain")
    return labels.select("doc_id", domain.alias("domain")).where("domain IS NOT NULL")


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for the whole documents table, with domains learnt from the labels table."""
    labelled = domains_of_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return domain_rates(spark.read.parquet(f"{data_dir}/documents.parquet"), labelled)
