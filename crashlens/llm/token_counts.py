"""Token counts under a unigram vocabulary, shared between words by their common prefixes."""

from __future__ import annotations

import functools
import math
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for the white space before a word, as in the vocabulary.
WORD_START = "▁"
#: Steps between nodes and word counts a worker keeps; beyond them it starts anew.
KEPT_NODES = 500_000
KEPT_WORDS = 1_000_000
#: Characters of a word that the trie shares and a worker remembers; what follows is worked out each time.
SHARED_CHARS = 64
#: Texts are split into words about this many characters at a time.
STRETCH_CHARS = 1_000_000

_SPACE = re.compile(r"\s")


@functools.lru_cache(maxsize=1)
def _tokenizer(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def _stretches(text: str | None) -> Iterator[list[str]]:
    """Words of a text, a bounded part of it at a time; no word is cut."""
    text, start = text or "", 0
    while len(text) - start > STRETCH_CHARS:
        space = _SPACE.search(text, start + STRETCH_CHARS)
        if space is None:
            break
        yield text[start : space.start()].split()
        start = space.start()
    yield text[start:].split()


def _tally(model_file: str):
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How often each piece occurs in this task's texts, in one row a piece."""
        tokenizer = _tokenizer(model_file)
        found = np.zeros(tokenizer.vocab_size())
        words: Counter[str] = Counter()

        def add_words() -> None:
            # The tokenizer's memory grows with a word, so very long ones go in parts.
            parts = [(w[i : i + STRETCH_CHARS], n) for w, n in words.items() for i in range(0, len(w), STRETCH_CHARS)]
            ids = tokenizer.encode([part for part, _ in parts], num_threads=1)
            times = np.repeat([n for _, n in parts], [len(own) for own in ids])
            found[:] += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64), times, len(found))
            words.clear()

        for batch in batches:
            for stretch in chain.from_iterable(map(_stretches, batch["text"])):
                words.update(stretch)
                if len(words) > KEPT_WORDS // 4:
                    add_words()
        if words:
            add_words()
        ids = np.flatnonzero(found)
        yield pd.DataFrame({"id": ids, "times": found[ids].astype(np.int64)})

    return tally


def corpus_pieces(docs: DataFrame, model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with their log-probabilities in ``docs(text)``.

    A piece's probability is its share of all pieces into which the vocabulary's own rules
    split the words of every text. Each piece counts once more than it was found, so that none
    is impossible. Only one count a piece leaves a task.
    """
    tallied = docs.select("text").mapInPandas(_tally(model_file), "id int, times long").groupBy("id").agg(F.sum("times"))
    times = dict(map(tuple, tallied.collect()))  # no more rows than the vocabulary has pieces
    model = _tokenizer(model_file)
    usual = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    found = np.array([times.get(i, 0) + 1 for i in usual], dtype=float)
    return dict(zip(map(model.id_to_piece, usual), np.log(found / found.sum()).tolist(), strict=True))


class PrefixTrie:
    """Best segmentations of all prefixes of the words put in.

    A node stands for a prefix and holds the forward score of its best segmentation and that
    segmentation's number of tokens. Both depend on the prefix alone, so they are worked out
    from the nodes above it. Only the branch of the last word is held: words in sorted order walk
    the trie depth first and make each node once. A character that no piece covers costs a
    token for each of its UTF-8 bytes, each less likely than any piece. Only the first
    ``SHARED_CHARS`` characters of a word get nodes, so that a text without white space takes
    no more memory than any other.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.byte_score = min(pieces.values(), default=0.0) - 5.0
        self.beginnings = {piece[:size] for piece in pieces for size in range(1, len(piece) + 1)}
        self.word = ""
        self.best: list[tuple[float, int]] = [(0.0, 0)]
        #: For each node, the longest end of its prefix with which a piece begins.
        self.ends: list[str] = [""]
        self.steps: dict[str, tuple[str, list[tuple[int, float, int]]]] = {}

    def _step(self, end: str) -> tuple[str, list[tuple[int, float, int]]]:
        """The longest end of ``end`` with which a piece begins, and the pieces that can come last.

        These are given by length, score and tokens; the first stands for single bytes.
        """
        if len(self.steps) > KEPT_NODES:
            self.steps.clear()
        size = len(end[-1].encode("utf-8", "replace"))
        last, kept = [(1, size * self.byte_score, size)], end
        while kept and kept not in self.beginnings:
            kept = kept[1:]
        for length in range(1, len(kept) + 1):
            own = self.pieces.get(kept[-length:])
            if own is not None:
                last.append((length, own, 1))
        step = self.steps[end] = kept, last
        return step

    def _extend(self, chars: str, best: list[tuple[float, int]], ends: list[str]) -> None:
        """Add the best segmentations of the prefixes that end with each of ``chars``."""
        end = ends[-1]
        for char in chars:
            end += char
            end, last = self.steps.get(end) or self._step(end)
            top = fewest = -math.inf
            for length, own, size in last:
                score, tokens = best[-length]
                score += own
                if score > top or score == top and tokens - size > fewest:
                    top, fewest = score, tokens - size
            best.append((top, fewest))
            ends.append(end)

    def count(self, word: str) -> int:
        """Tokens in the best segmentation of a word; of equal ones, the shortest."""
        shared = 0
        for char, before in zip(word, self.word, strict=False):
            if char != before:
                break
            shared += 1
        del self.best[shared + 1 :], self.ends[shared + 1 :]
        self.word = word[:SHARED_CHARS]
        self._extend(self.word[shared:], self.best, self.ends)
        best, ends = self.best, self.ends
        for start in range(SHARED_CHARS, len(word), 1000):
            best, ends = best[-self.longest :], ends[-1:]
            self._extend(word[start : start + 1000], best, ends)
        return -best[-1][1]


class WordTokens(dict[str, int]):
    """Tokens of each word; a word is looked up in the trie when it is first asked for."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.trie = PrefixTrie(pieces)

    def __missing__(self, word: str) -> int:
        tokens = self.trie.count(WORD_START + word)
        if len(word) <= SHARED_CHARS:
            self[word] = tokens
        return tokens

    def _add(self, held: list[tuple[int, list[str]]], counts: np.ndarray) -> None:
        """Add words and tokens of parts of texts to the ``counts`` of these texts."""
        if len(self) > KEPT_WORDS:
            self.clear()
        new = {word for _, words in held for word in words if word not in self and len(word) <= SHARED_CHARS}
        for word in sorted(new):  # those with a common prefix follow each other
            self[word] = self.trie.count(WORD_START + word)
        for text, words in held:
            counts[text] += len(words), sum(map(self.__getitem__, words))

    def of_texts(self, texts: Sequence[str | None]) -> np.ndarray:
        """Words and tokens of each text, a row a text."""
        counts = np.zeros((len(texts), 2), dtype=np.int64)
        held, size = [], 0
        for i, text in enumerate(texts):
            for words in _stretches(text):
                held.append((i, words))
                size += len(words)
                if size > KEPT_WORDS // 2:
                    self._add(held, counts)
                    held, size = [], 0
        self._add(held, counts)
        return counts

    def of_text(self, text: str | None) -> tuple[int, int]:
        """Words and tokens of a text."""
        return tuple(self.of_texts([text])[0].tolist())


@functools.lru_cache(maxsize=1)
def _word_tokens(pieces: tuple[tuple[str, float], ...]) -> WordTokens:
    return WordTokens(dict(pieces))


def count_tokens(docs: DataFrame, model_file: str | None = None, pieces: dict[str, float] | None = None) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs(doc_id, text)``.

    Words are runs without white space. ``pieces`` are the vocabulary's log-probabilities; if
    not given, they are those of ``docs`` itself (see ``corpus_pieces``) for the sentencepiece
    vocabulary ``model_file``, which defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names. NULL, empty and blank texts have no tokens; repeated rows and
    rows without an id are counted each.
    """
    if pieces is None:
        pieces = corpus_pieces(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = tuple(pieces.items())

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = _word_tokens(known)  # shared by the tasks of a worker
        for texts in batches:
            yield pd.DataFrame(tokens.of_texts(texts), columns=["n_words", "n_tokens"])

    counted = docs.select("doc_id", F.pandas_udf(count, "n_words long, n_tokens long")("text").alias("counts"))
    return counted.select("doc_id", "counts.n_words", "counts.n_tokens")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
