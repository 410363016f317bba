"""I-Match document fingerprints: hashes of a text's telling terms under random lexicons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.workspace import written

#: Share of documents that a term may occur in; rarer and commoner terms are left out.
RAREST, COMMONEST = 0.0001, 0.2
#: Flags that a lexicon has for each of its terms, at least. Each term has two of them.
FLAGS_PER_TERM = 12
#: Flags in a byte of a lexicon. Bytes stay below 128, so that SQL can read them as characters.
FLAGS_PER_BYTE = 6
#: Below this many terms in the band, a text keeps all its terms.
LEAST_TERMS = 4
#: Random lexicons of each level. Those of the first share out all terms, those of each further one a quarter of the terms before.
PER_LEVEL = 16
#: Levels of lexicons, at least; long texts take more.
LEAST_LEVELS = 4
#: A lexicon in which both texts have more terms than this does not speak for their likeness.
SPARSE_TERMS = 2


def _term_hashes(text: str) -> Column:
    """Distinct hashed words of a text column."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _random_parts(terms: Column, levels: int) -> Column:
    """What each random lexicon keeps of an array of hashed terms, by bits of the hashes."""
    thinned = F.array(terms, *(F.filter(terms, _lacks_bits((4**k - 1) << 28)) for k in range(1, levels)))
    places = F.array(*(F.lit(k << 24) for k in range(PER_LEVEL)))
    return F.flatten(
        F.transform(
            thinned, lambda own: F.transform(places, lambda p: F.filter(own, lambda t: t.bitwiseAND(F.lit((PER_LEVEL - 1) << 24)) == p))
        )
    )


def _lacks_bits(bits: int) -> Callable[[Column], Column]:
    return lambda term: term.bitwiseAND(F.lit(bits)) == 0


def _flag_places(term: Column, flags: int) -> tuple[Column, Column]:
    """Where a hashed term has its two flags."""
    return F.pmod(term, F.lit(flags)), F.pmod(term, F.lit(flags - 1))


def band_lexicon(docs: DataFrame) -> bytes:
    """The terms whose document frequency lies within the band, as a table of flags.

    Every term of every row of ``docs(text)`` is counted by itself. Terms of a single row count
    as too rare in any corpus. A term is in the lexicon if both its flags are set; all terms
    of the band are, and up to about one in forty others. The lexicon's size follows from the
    number of terms in the band, which is at most the mean number of distinct terms of a text
    over ``RAREST``, however many texts there are.
    """
    counts = docs.select(F.explode(_term_hashes("text")).alias("term")).groupBy("term").count()
    total = docs.count()
    band = F.col("count").between(max(2.0, RAREST * total), max(2.0, COMMONEST * total))
    terms = written(counts.where(band).select("term"), "band-terms")
    # Ten bytes at a time fit into a long.
    size = terms.count() * FLAGS_PER_TERM // (10 * FLAGS_PER_BYTE) + 1
    places = terms.select(F.explode(F.array(*_flag_places(F.col("term"), size * 10 * FLAGS_PER_BYTE))).alias("place"))
    words = places.select(
        F.expr(f"int(place div {10 * FLAGS_PER_BYTE})").alias("word"),
        F.expr(f"shiftleft(1L, int(place % {10 * FLAGS_PER_BYTE}))").alias("bit"),
    )
    lexicon = bytearray(size * 10)
    for word, bits in words.groupBy("word").agg(F.bit_or("bit")).collect():
        lexicon[word * 10 : word * 10 + 10] = (bits >> FLAGS_PER_BYTE * i & 2**FLAGS_PER_BYTE - 1 for i in range(10))
    return bytes(lexicon)


def in_lexicon(term: Column, lexicon: Column, flags: int) -> Column:
    """Whether a hashed term has both its flags set in a lexicon with so many flags."""

    def is_set(place: Column) -> Column:
        byte = F.substring(lexicon, F.floor(place / FLAGS_PER_BYTE).cast("int") + 1, F.lit(1))
        return F.getbit(F.ascii(byte.cast("string")), F.pmod(place, F.lit(FLAGS_PER_BYTE)).cast("int")) == 1

    first, second = map(is_set, _flag_places(term, flags))
    return first & second


def lexicon_levels(docs: DataFrame) -> int:
    """How many levels of random lexicons suit every row of ``docs(text)``.

    The last level's lexicons keep about one term of the text with the most terms, or fewer,
    so that texts of any length have several lexicons with one or two of their terms.
    """
    most = docs.agg(F.max(F.size(_term_hashes("text")))).first()[0] or 0
    levels = LEAST_LEVELS
    while most > PER_LEVEL * 4 ** (levels - 1):
        levels += 1
    return levels


def fingerprint(text: str, lexicon: bytes, levels: int) -> Column:
    """The fingerprint of a text column: four characters for each random lexicon.

    Distinct terms within the band are sorted, each lexicon keeps a random part of them, and
    what it keeps is hashed to three hexadecimal digits after its number of terms (9: more).
    Lexicons differ in how many terms they keep, so that some suit any length of text.
    Only fingerprints with the same lexicon and levels can be compared.
    """
    every = F.array_sort(_term_hashes(text))
    flags = len(lexicon) * FLAGS_PER_BYTE
    # A one-element array holds the terms, so that they are worked out once, and the lexicon, so
    # that the plan names it once.
    chosen = F.transform(
        F.array(F.struct(every.alias("every"), F.lit(lexicon).alias("lexicon"))),
        lambda x: F.struct(
            x["every"].alias("every"), F.filter(x["every"], lambda term: in_lexicon(term, x["lexicon"], flags)).alias("band")
        ),
    )
    terms = F.transform(chosen, lambda x: F.when(F.size(x["band"]) < LEAST_TERMS, x["every"]).otherwise(x["band"]))
    kept = F.flatten(F.transform(terms, lambda own: _random_parts(own, levels)))
    digits = F.transform(
        kept,
        lambda part: F.concat(
            F.least(F.size(part), F.lit(9)).cast("string"), F.lpad(F.hex(F.pmod(F.xxhash64(part), F.lit(4096))), 3, "0")
        ),
    )
    return F.lower(F.array_join(digits, ""))


def likeness(first: str, second: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1.

    The share of lexicons with equal hashes, among those in which either text has terms and
    one of them has at most ``SPARSE_TERMS``. In such lexicons, that share estimates the part
    of all terms that the texts have in common. Equal fingerprints give 1.
    """
    places = F.sequence(F.lit(0), (F.length(first) / 4).cast("int") - 1)
    pairs = F.transform(
        places, lambda i: F.struct(F.col(first).substr(i * 4 + 1, F.lit(4)).alias("a"), F.col(second).substr(i * 4 + 1, F.lit(4)).alias("b"))
    )
    telling = F.filter(
        pairs,
        lambda p: (F.greatest(p["a"], p["b"]) >= "1") & (F.least(p["a"], p["b"]) < str(SPARSE_TERMS + 1)),
    )
    equal = F.size(F.filter(telling, lambda p: p["a"] == p["b"]))
    return F.when(F.col(first) == F.col(second), 1.0).otherwise(
        F.coalesce(F.try_divide(equal.cast("double"), F.size(telling)), F.lit(0.0))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs(doc_id, text)``.

    The lexicon comes from all of ``docs``. NULL counts as empty; texts without words share a
    fingerprint, as do all equal texts. Repeated rows are returned as often as they came.
    """
    return docs.select("doc_id", fingerprint("text", band_lexicon(docs), lexicon_levels(docs)).alias("fingerprint"))


def next_documents(sizes: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, next_id)``: the next smaller ``doc_id``, and for the smallest the largest.

    Rows are dealt by ranges of ``doc_id``; only one row per range is ordered in one place.
    """
    ranged = written(
        sizes.repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()), "document-order"
    )
    heads = ranged.groupBy("part").agg(F.max("doc_id").alias("head"))
    following = heads.select("part", F.lead("head").over(Window.orderBy("part")).alias("after"))
    top = heads.agg(F.max("head")).first()[0]
    within = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    placed = ranged.withColumn("within", within).join(F.broadcast(following), "part")
    return placed.select("doc_id", "n_chars", F.coalesce("within", "after", F.lit(top)).alias("next_id"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit that replaces the last third of each text.

    The replacement is as much of the start of the next document, in descending ``doc_id``
    (after the last, the first). Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint`` and the likeness of each fingerprint to the edited text's,
    ``near_edited``, and to the next document's, ``near_next``. NULL counts as empty. Rows
    need distinct ids; those without one are left out. An empty table gives no rows.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon, levels = band_lexicon(texts), lexicon_levels(texts)
    order = written(next_documents(texts.select("doc_id", F.char_length("text").alias("n_chars"))), "document-order")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), F.expr("n_chars div 3").alias("n"))
    starts = texts.join(wanted, "doc_id").select(F.col("for_id").alias("doc_id"), F.expr("left(text, int(n))").alias("start"))
    edited = texts.join(starts, "doc_id").select(
        "doc_id",
        "text",
        F.char_length("text").alias("n_chars"),
        F.expr("concat(left(text, char_length(text) - int(char_length(text) div 3)), start)").alias("edited"),
    )
    prints = written(
        edited.select(
            "doc_id",
            "n_chars",
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            fingerprint("text", lexicon, levels).alias("fingerprint"),
            fingerprint("edited", lexicon, levels).alias("edited_fingerprint"),
        ),
        "fingerprints",
    )
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    compared = prints.join(order.select("doc_id", "next_id"), "doc_id").join(following, "next_id")
    return compared.select(
        *prints.columns,
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole documents table and of its edited texts."""
    return compare_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
