"""Token ids of a corpus in compressed binary files with fast access to single documents.

One folder holds shard files and the zstandard dictionary they share. A shard is

- 8 bytes magic and the 32-byte SHA-256 of the dictionary (zeros: none),
- one zstandard frame per document: its ids as little-endian unsigned 32-bit integers,
- the index: per document ``doc_id``, frame offset, frame length, number of ids and the ids
  before it in the shard, five little-endian signed 64-bit integers,
- the number of documents as a little-endian unsigned 64-bit integer.
"""

from __future__ import annotations

import functools
import hashlib
import os
import string
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm import storage
from crashlens.workspace import new_work_dir, written

MAGIC = b"TOKIDS01"
HEADER_BYTES = len(MAGIC) + 32
END_ID = 0
#: The dictionary serves short documents, so it is trained on some of them, the first that are stored.
SAMPLE_DOCUMENTS = 1024
SAMPLE_CHARS = 4096
DICTIONARY_BYTES = 32_768
#: Memory for words and their ids that a worker keeps at hand; beyond it starts anew.
KEPT_BYTES, WORD_BYTES = 300_000_000, 200
#: Characters that the tokenizer gets at once of a text encoded whole, and of all texts split into words at once.
PIECE_CHARS, BATCH_CHARS = 1_000_000, 10_000_000

_NO_ID = np.iinfo(np.int64).min
APART = "apart"
_SPACE = " \t\r\n"
#: Kinds of bytes: white space, letters and digits, and marks that are never joined with these before them.
_IS_SPACE, _IS_ALNUM, _IS_MARK = (
    np.isin(np.arange(256), list(kind.encode()))
    for kind in (_SPACE, string.digits + string.ascii_letters, string.punctuation.replace("'", ""))
)
_SHARD = "shard int, path string, documents long, tokens long, dictionary string"


def _pieces(text: str) -> Iterator[str]:
    """The text, a long one cut before single white space."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        end = text.find(" ", start + PIECE_CHARS)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def _starts(raw: np.ndarray) -> np.ndarray:
    """Whether a word starts at each byte of UTF-8 text, and at its end.

    Words start with their white space, at a mark after a letter or digit, and at a letter or
    digit after a single line break.
    """
    space, alnum = _IS_SPACE[raw], _IS_ALNUM[raw]
    starts = np.zeros(len(raw) + 1, dtype=bool)
    starts[1:-1] = space[1:] & ~space[:-1] | _IS_MARK[raw[1:]] & alnum[:-1]
    starts[2:-1] |= alnum[2:] & (raw[1:-1] == ord("\n")) & ~space[:-2]
    return starts


class Encoder:
    """Encodes texts as little-endian 32-bit ids, each distinct word once.

    A byte-level BPE tokenizer never joins a character with white space after it, a letter or
    digit with a mark after it, or a line break with a letter after it, so a text's ids are those
    of its words (see ``_starts``). Only where a word ends in rarer white space does its neighbour
    matter; such texts are encoded whole. Words of letters alone need no further splitting and go
    straight to the tokenizer's model.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: The model's spelling of a space and of each letter met so far; None for other characters.
        self.spelling: dict[str, str | None] = {" ": self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]}
        self.known: dict[str, bytes | str] = {}
        self.kept = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_as_bytes(x.ids) for x in found]

    def _spell(self, char: str) -> str | None:
        """How the model spells a letter that the tokenizer keeps together with others."""
        if self.tokenizer.normalizer is not None or not char.isalpha():
            return None
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(f" a{char}a")
        return parts[0][0][2:-1] if len(parts) == 1 else None

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words."""
        known, tokenize = self.known, self.model.tokenize
        chars = set().union(*words)
        for char in chars.difference(self.spelling):
            self.spelling[char] = self._spell(char)
        # Letters of scripts that the tokenizer does not know as such
        strange = {char for char in chars if char.isalpha() and self.spelling[char] is None}
        letters, others = [], []
        for word in words:
            plain = word.removeprefix(" ").isalpha() and (not strange or strange.isdisjoint(word))
            (letters if plain else others).append(word)
        table = {ord(char): self.spelling[char] for char in chars if self.spelling[char]}
        # One translation for all words; none of them has a line break.
        for word, spelt in zip(letters, "\n".join(letters).translate(table).split("\n"), strict=False):
            known[word] = _as_bytes([token.id for token in tokenize(spelt)])
        for word, ids in zip(others, self._encode(others), strict=True):
            known[word] = APART if word[-1].isspace() and word.strip(_SPACE) else ids
        self.kept += WORD_BYTES * len(words) + sum(map(len, words))

    def _look_up(self, words: list[str]) -> list[bytes | str]:
        """The ids of each word, or ``APART`` where its neighbour matters."""
        found = list(map(self.known.get, words))
        if None in found:
            self._learn([word for word, ids in zip(words, found, strict=True) if ids is None])
            found = list(map(self.known.get, words))
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        if self.kept > KEPT_BYTES:
            self.known, self.kept = {}, 0
        raw = "".join(texts).encode()
        ends = np.cumsum([0, *pc.binary_length(pa.array(texts, pa.large_string())).to_pylist()])
        starts = _starts(np.frombuffer(raw, np.uint8))
        starts[ends] = True
        starts = np.flatnonzero(starts)
        # Arrow numbers the distinct words; only these are looked up.
        split = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw))
        coded = split.dictionary_encode()
        found = self._look_up(coded.dictionary.to_pylist())
        apart = np.array([ids is APART for ids in found], dtype=bool)
        ids = pa.array([b"" if ids is APART else ids for ids in found], pa.large_binary()).take(coded.indices)
        first = np.searchsorted(starts, ends)
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[first].tolist() if len(ids) else [0] * len(first)
        joined = memoryview(ids.buffers()[2] or b"")
        odd = np.append(0, np.cumsum(apart[coded.indices.to_numpy()]))[first]
        for i, text in enumerate(texts):
            if any(mark in text for mark in self.special):
                yield self._encode([text])[0]
            elif odd[i] != odd[i + 1]:
                yield b"".join(self._encode(list(_pieces(text))))
            else:
                yield joined[bounds[i] : bounds[i + 1]].tobytes()


def _as_bytes(ids: list[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared zstandard dictionary for serialized id arrays; empty where samples are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def _dictionary_path(folder: str, digest: str) -> str:
    return f"{folder}/{digest}.zdict"


def _bounded(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of a batch, about ``BATCH_CHARS`` characters at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
        ids.append(doc_id)
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size > BATCH_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _write_shard(folder: str, tokenizer_file: str, raw: bytes):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder = _encoder(tokenizer_file)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw))
        digest = hashlib.sha256(raw).digest() if raw else bytes(32)
        path, out = storage.create(folder, "shard", ".tok")
        index, offset, before = [], HEADER_BYTES, 0
        end = np.array([END_ID], dtype="<u4").tobytes()
        with out:
            out.write(MAGIC + digest)
            while first is not None:
                for doc_ids, texts in _bounded(first):
                    for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                        frame = compressor.compress(ids + end)
                        count = len(ids) // 4 + 1
                        index.append((_NO_ID if doc_id is None else doc_id, offset, len(frame), count, before))
                        out.write(frame)
                        offset += len(frame)
                        before += count
                first = next(batches, None)
            out.write(np.array(index, dtype="<i8").tobytes())
            out.write(np.array([len(index)], dtype="<u8").tobytes())
        shard = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard], pa.int32()),
                "path": [path],
                "documents": [len(index)],
                "tokens": [before],
                "dictionary": [digest.hex() if raw else ""],
            }
        )

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into shard files under ``folder``, in ascending ``doc_id`` order.

    Every whole text is encoded (NULL counts as empty) and ends with id 0. Returns the table
    of finished shards: ``shard`` (their order), ``path``, ``documents``, ``tokens`` and the
    ``dictionary``'s SHA-256. Rows without ``doc_id`` come first; repeated ids are ordered by
    text; other columns are ignored. An empty table gives no shard.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS))
    texts = [r["text"] for r in short.select("text").limit(SAMPLE_DOCUMENTS).collect()]
    raw = train_dictionary(list(Encoder(tokenizer_file).encode(texts))) if texts else b""
    if raw:
        store, inner = storage.fs.FileSystem.from_uri(_dictionary_path(folder, hashlib.sha256(raw).hexdigest()))
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        with store.open_output_stream(inner, compression=None) as out:
            out.write(raw)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(_write_shard(folder, tokenizer_file, raw), _SHARD), "token-shards")


class ShardReader:
    """Documents of one shard, by position; reads the index and only the frames asked for."""

    def __init__(self, path: str):
        self.file = storage.open_file(path)
        size = self.file.size()
        (count,) = np.frombuffer(storage.read_range(self.file, size - 8, 8), dtype="<u8")
        index = storage.read_range(self.file, size - 8 - int(count) * 40, int(count) * 40)
        self.index = np.frombuffer(index, dtype="<i8").reshape(-1, 5)
        head = storage.read_range(self.file, 0, HEADER_BYTES)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        raw = b""
        if any(head[8:]):
            with storage.open_file(_dictionary_path(path.rpartition("/")[0], head[8:].hex())) as file:
                raw = file.read()
            if hashlib.sha256(raw).digest() != head[8:]:
                raise ValueError(f"the dictionary of {path} has changed")
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(raw))

    def ids(self, place: int) -> bytes:
        """The ids of the document at ``place``, as little-endian 32-bit integers."""
        _, offset, length, _, _ = self.index[place].tolist()
        return self.decompressor.decompress(storage.read_range(self.file, offset, length))

    def find(self, doc_id: int) -> list[int]:
        """Places of the rows with this ``doc_id``, by binary search."""
        low, high = np.searchsorted(self.index[:, 0], [doc_id, doc_id + 1])
        return list(range(low, high))

    def close(self) -> None:
        self.file.close()


def _read_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, before in zip(batch["path"], batch["before"], strict=True):
            reader = ShardReader(path)
            index = reader.index
            digests, counts = [], []
            for place in range(len(index)):
                ids = reader.ids(place)
                digests.append(zlib.crc32(ids))
                counts.append(len(ids) // 4)
            reader.close()
            ids = pd.array(index[:, 0], dtype="Int64")
            ids[index[:, 0] == _NO_ID] = pd.NA
            yield pd.DataFrame(
                {"doc_id": ids, "start": before + index[:, 4], "n_tokens": counts, "ids_crc32": digests}
            )


def read_token_files(shards: DataFrame) -> DataFrame:
    """Per document of the shard files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned CRC-32
    of the decompressed ids, so every document is read in full.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = shards.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, shards.count())).mapInPandas(
        _read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encode_corpus(docs: DataFrame, tokenizer_file: str | None = None, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and return what reading them back gives.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR``
    names; ``folder`` defaults to a new one in the session's shared storage.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = folder or new_work_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_file))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the whole documents table, read back."""
    return encode_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"))
