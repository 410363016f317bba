"""Toxicity of texts by a weighted grammar of insults and threats.

Small finite-state transducers mark what a clause does with a hurtful word: denies it, reports
it as said by someone, or aims it at a person. Composed, they are one machine that reads a
clause once. Each hurtful word brings its weight, learnt from labelled documents, and the marks
add theirs; the clauses, not the words by themselves, make the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.workspace import written

#: Labelled documents that the insults are learnt from, at most.
TRAINING_DOCUMENTS = 20_000
#: Documents scored from here on count as toxic.
TOXIC_SCORE = 0.5
#: Lengths of word beginnings that can be insults; a blank marks the end of a word.
STEM_SIZES = range(4, 10)
#: Insults after which a toxic document counts as explained.
EXPLAINED = 3
#: Words of this many letters tell texts apart.
TELLING_LETTERS = 8
#: Characters that are read at once, up to the next end of a clause.
PIECE_CHARS = 1_000_000

# Words of the grammar in English, German, French and Spanish.
TARGETS = set("you your yours u he she they him her them du dich dir ihr euch sie tu te toi vous il elle ils ti usted él ella ellos".split())
NEGATIONS = set("not no never nobody isn aren wasn nicht kein keine nie niemand ne pas jamais aucun nunca nadie ningún".split())
REPORTS = set("said says wrote called quoted claimed sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó".split())
THREATS = set("kill hurt beat stab shoot töten schlagen erschießen tuer frapper poignarder matar golpear apuñalar".split())
#: Log-odds of a threat word, and what each mark adds to the weight of an insult or threat.
THREAT_WEIGHT = -1.0
MARKS = {"plain": 0.0, "aimed": 1.5, "denied": -6.0, "reported": -5.0}
#: Words over which a negation and a target reach.
NEGATION_REACH, TARGET_REACH = 3, 4

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
HURTS = ("plain", "aimed", "denied", "reported")
SYMBOLS = ("word", "target", "negation", "report", *HURTS)


@dataclass(frozen=True)
class Transducer:
    """Reads one symbol at a time; ``moves[state][symbol]`` is the next state and the symbol written."""

    moves: tuple[dict[str, tuple[int, str]], ...]

    def then(self, other: Transducer) -> Transducer:
        """The composition: one machine that writes what ``other`` makes of this one's output."""
        places, moves, open_ = {(0, 0): 0}, [], [(0, 0)]
        for here, there in open_:
            row = {}
            for symbol, (state, written_) in self.moves[here].items():
                after, out = other.moves[there][written_]
                if (state, after) not in places:
                    places[state, after] = len(places)
                    open_.append((state, after))
                row[symbol] = places[state, after], out
            moves.append(row)
        return Transducer(tuple(moves))

    def read(self, symbols: Iterable[str]) -> Iterator[str]:
        state = 0
        for symbol in symbols:
            state, out = self.moves[state][symbol]
            yield out


def _marking(trigger: str, mark: str, reach: int | None) -> Transducer:
    """Marks plain hurtful words up to ``reach`` words after a trigger; without reach, to the end of the clause.

    State 0 has seen no trigger; the others count the words that its reach still covers.
    """
    last = reach or 1
    moves = []
    for state in range(last + 1):
        after = state if reach is None else max(0, state - 1)
        row = {symbol: (after, symbol) for symbol in SYMBOLS}
        if state:
            row["plain"] = (after, mark)
        row[trigger] = (last, trigger)
        moves.append(row)
    return Transducer(tuple(moves))


GRAMMAR = (
    _marking("report", "reported", None)
    .then(_marking("negation", "denied", NEGATION_REACH))
    .then(_marking("target", "aimed", TARGET_REACH))
)


def _pieces(text: str) -> Iterator[str]:
    """A text in lower case, a long one in parts that end with a clause."""
    start = 0
    while start < len(text):
        end = _CLAUSE_END.search(text, start + PIECE_CHARS) if len(text) - start > PIECE_CHARS else None
        stop = end.end() if end else len(text)
        yield text[start:stop].lower()
        start = stop


def _stems(text: str | None) -> set[str]:
    """All beginnings of the words of a text."""
    words = {w for piece in _pieces(text or "") for w in _TOKEN.findall(piece)}
    return {f"{w} "[:size] for w in words for size in STEM_SIZES}


def _signature(texts: pd.Series) -> pd.Series:
    """A number that copies of a text, with a few words changed or not, mostly share."""
    hashes = []
    for text in texts:
        words = {w for piece in _pieces(text or "") for w in _TOKEN.findall(piece)}
        hashes.append(min((crc32(w.encode()) for w in words if len(w) >= TELLING_LETTERS), default=crc32((text or "").encode())))
    return pd.Series(hashes)


class Grammar:
    """Scores texts, given the log-odds of each insult stem and of texts without any match."""

    def __init__(self, insults: dict[str, float], otherwise: float):
        self.insults, self.otherwise = insults, otherwise
        self.heads = {stem[:3] for stem in insults} | {word[:3] for word in THREATS}

    def weight(self, word: str) -> float | None:
        """Log-odds of a hurtful word by its longest known stem, or None."""
        for size in reversed(STEM_SIZES):
            if (found := self.insults.get(f"{word} "[:size])) is not None:
                return found
        return THREAT_WEIGHT if word in THREATS else None

    def _clause(self, words: list[str]) -> list[float]:
        """Weights of the hurtful words of a clause, as the grammar marks them."""
        weights = [self.weight(w) for w in words]
        if not any(w is not None for w in weights):
            return []
        symbols = (
            "plain" if hurt is not None
            else "negation" if word in NEGATIONS
            else "report" if word in REPORTS
            else "target" if word in TARGETS
            else "word"
            for word, hurt in zip(words, weights, strict=True)
        )
        marked = zip(GRAMMAR.read(symbols), weights, strict=True)
        return [hurt + MARKS[symbol] for symbol, hurt in marked if hurt is not None]

    def clauses(self, text: str | None) -> Iterator[float]:
        """The strongest weight of each clause that has a hurtful word."""
        for piece in _pieces(text or ""):
            tokens = _TOKEN.findall(piece)
            done = 0
            for place in [i for i, w in enumerate(tokens) if w[:3] in self.heads]:
                if place < done:
                    continue
                start = place
                while start and not _CLAUSE_END.match(tokens[start - 1]):
                    start -= 1
                done = place
                while done < len(tokens) and not _CLAUSE_END.match(tokens[done]):
                    done += 1
                if found := self._clause(tokens[start:done]):
                    yield max(found)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic: the clauses' odds together, or those of texts without a match."""
        odds = sum(math.exp(min(w, 30.0)) for w in self.clauses(text))
        odds = max(odds, math.exp(self.otherwise))
        return odds / (1 + odds)


def _evidence(toxic: float, clean: float, share: float) -> float:
    """Log-likelihood ratio for documents with a stem being toxic more often than ``share``."""
    total = toxic + clean
    if toxic <= share * total:
        return 0.0
    return toxic * math.log(toxic / total / share) + (clean * math.log(clean / total / (1 - share)) if clean else 0.0)


def _covering(found: list[set[str]], clean: dict[str, int], share: float, least: float) -> list[str]:
    """Stems that explain the toxic documents, each by those that few earlier ones explain.

    A document is explained by ``EXPLAINED`` stems, after which the words that merely come
    along with its insults no longer count. Of stems that explain as many documents the
    longest is taken.
    """
    explained_by: Counter = Counter()
    holders = defaultdict(set)
    for i, stems in enumerate(found):
        for stem in stems:
            holders[stem].add(i)
    chosen: list[str] = []
    while holders:
        best = max(holders, key=lambda s: (_evidence(len(holders[s]), clean[s], share), len(s), s))
        if _evidence(len(holders[best]), clean[best], share) < least:
            break
        chosen.append(best)
        explained_by.update(held := holders.pop(best))
        explained = {i for i in held if explained_by[i] == EXPLAINED}
        # Longer and shorter beginnings of the same words tell nothing new about these documents.
        alike = {s for s in holders if s.startswith(best) or best.startswith(s)}
        holders = {s: left for s, docs in holders.items() if (left := docs - (held if s in alike else explained))}
    return chosen


def train(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn insults from ``docs(doc_id, text)`` with the 0/1 column ``toxic`` of ``labels``.

    The ``TRAINING_DOCUMENTS`` labelled ids that come first by hash take part, which bounds
    what reaches the driver; of copies among them one counts. Rows without a label are ignored,
    and an id with both labels counts as toxic. Without labelled documents of both kinds no insults are known.
    """
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    signature = F.pandas_udf(_signature, "long")
    texts = docs.select("doc_id", "text").join(sample, "doc_id").withColumn("signature", signature("text"))
    texts = written(texts.groupBy("signature", "toxic").agg(F.max("text").alias("text")), "toxicity")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Grammar({}, math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5)))
    share = sizes[1] / sum(sizes.values())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                counts[toxic].update(_stems(text))
        stems = list(counts[1].keys() | counts[0].keys())
        yield pd.DataFrame({"stem": stems, "toxic": [counts[1][s] for s in stems], "clean": [counts[0][s] for s in stems]})

    counted = texts.select("text", "toxic").mapInPandas(count, "stem string, toxic long, clean long")
    counted = written(counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity")
    # So much evidence that hardly any stem has it by chance.
    least = math.log(100 * counted.count())
    frequent = counted.where((F.col("toxic") > share * (F.col("toxic") + F.col("clean"))) & (F.col("toxic") * -math.log(share) >= least))
    rows = {r["stem"]: r for r in frequent.collect()}
    clean = {s: r["clean"] for s, r in rows.items() if _evidence(r["toxic"], r["clean"], share) >= least}

    def pick(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(_stems(t) & clean.keys()) for t in texts])

    toxic = texts.where("toxic = 1").select(F.pandas_udf(pick, "array<string>")("text").alias("stems"))
    chosen = _covering([set(r["stems"]) for r in toxic.collect()], clean, share, least)
    insults = {s: math.log((rows[s]["toxic"] + 0.5) / (clean[s] + 0.5)) for s in chosen}
    model = Grammar(insults, 0.0)
    matched = F.pandas_udf(lambda texts: pd.Series([any(True for _ in model.clauses(t)) for t in texts]), "boolean")
    rest = {r["toxic"]: r["count"] for r in texts.where(~matched("text")).groupBy("toxic").count().collect()}
    return Grammar(insults, math.log((rest.get(1, 0) + 0.5) / (rest.get(0, 0) + 0.5)))


def is_held_out() -> F.Column:
    """Whether a ``doc_id`` belongs to the fifth of documents that the grammar never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``, from its whole text.

    ``predicted`` is 1 from a score of ``TOXIC_SCORE``. Empty and NULL texts are scored as
    texts without a match. Repeated rows are returned as often as they came, and rows without
    ``doc_id`` are scored like any other. An empty table gives no rows.
    """
    model = train(docs, labels.where(~is_held_out()))
    score = F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype=float), "double")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the whole documents table."""
    return score_toxicity(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
