"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crashlens.llm import (
    decontamination,
    fingerprints,
    mixing,
    quality,
    repeated_text,
    simhash,
    token_counts,
    token_files,
    url_rules,
    web_archive,
)

WORDS = "amber basil cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl quartz".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, code string, id string"


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", ".", ","]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = _text(1, 80)
    rows = [None, "", "   ", "one", base, base, base + " tail", _text(2, 60) + "\n" + base, _text(3, 3000), "é\xa0 ü  x"]
    return [*rows, *(_text(seed, 40) for seed in range(10, 20)), "x " * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns clash with names that operators use themselves.
    rows = [(i * 3, t, "en", "s", len(t or ""), "c", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, texts, empty):
    codes = [_simhash(t) for t in texts]
    group = list(range(len(codes)))
    for _ in codes:
        for a in range(len(codes)):
            for b in range(len(codes)):
                if (codes[a] ^ codes[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    want = {(i * 3, f"{codes[i]:016x}", group[i] * 3) for i in range(len(codes))}
    assert {tuple(r) for r in simhash.near_duplicate_groups(docs, tile_rows=4).collect()} == want
    assert simhash.near_duplicate_groups(empty).count() == 0
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == {g * 3 for g in group}


@pytest.mark.parametrize("stretch_bytes", [130, 5000, repeated_text.STRETCH_BYTES])
def test_repeated_text_equals_brute_force(docs, texts, empty, stretch_bytes):
    seen, want = set(), set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for start in range(len(raw) - 99):
            string = raw[start : start + 100]
            if string in seen:
                covered[start : start + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(x for x, gone in zip(raw, covered, strict=True) if not gone)
        runs = sum(1 for k, gone in enumerate(covered) if gone and (k == 0 or not covered[k - 1]))
        want.add((i * 3, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeated_text.remove_repeats(docs, stretch_bytes).collect()} == want
    assert repeated_text.remove_repeats(empty).count() == 0


def test_large_groups_are_cut_and_merged(monkeypatch):
    pieces = [_text(seed % 3, 30).encode() for seed in range(12)]
    ids, starts = np.arange(12), np.zeros(12, dtype=np.int64)
    first = repeated_text.Shard(ids[:6], starts[:6], pieces[:6])
    second = repeated_text.Shard(ids[6:], starts[6:], pieces[6:])
    first.merge(second)
    assert set(second.repeats()["doc_id"]) == set(range(6, 12))
    assert set(first.repeats()["doc_id"]) == {3, 4, 5}


def test_suffix_array_and_common_prefixes():
    for raw in (b"banana" * 40, b"\0\0\0\0\0\0\0", bytes(np.random.default_rng(1).integers(97, 99, 500, dtype=np.uint8))):
        data = np.frombuffer(raw, np.uint8)
        order = repeated_text.suffix_array(data)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        got = repeated_text.common_prefixes(data, order).tolist()
        pairs = zip(order[:-1], order[1:], strict=True)
        assert got[1:] == [min(100, len(os.path.commonprefix([raw[a:], raw[b:]]))) for a, b in pairs]


def test_token_files_round_trip(spark, docs, texts, empty, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    shards = token_files.write_token_files(docs, f"{scratch}/tokens", file)
    before, want = 0, set()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.add((i * 3, before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        before += len(ids)
    assert {tuple(r) for r in token_files.read_token_files(shards).collect()} == want
    found = 0
    for row in shards.collect():
        reader = token_files.ShardReader(row["path"])
        for place in reader.find(12):
            ids = np.frombuffer(reader.ids(place), "<u4").tolist()
            found += tokenizer.decode(ids[:-1]) == texts[4]
        reader.close()
    assert found == 1
    assert token_files.encode_corpus(empty).count() == 0


@pytest.mark.parametrize("piece", [7, 1_000_000])
def test_ids_by_word_equal_the_tokenizer(monkeypatch, piece):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "PIECE_CHARS", piece)
    rng = random.Random(1)
    odd = ["a  b", "  a", "a ", "\n", "a\n\nb", "x\0 y", "a\t b", "<|endoftext|> a", "", "a \u00a0 b", "x" * 300_000]
    odd += ["".join(rng.choices("ab .,\n\t\r\u00a0é1$'s\u0301-", k=30)) for _ in range(3000)]
    want = [x.ids for x in Tokenizer.from_file(file).encode_batch(odd, add_special_tokens=False)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in token_files.Encoder(file).encode(odd)]
    assert got == want and list(token_files.Encoder(file).encode([])) == []


def test_words_of_letters_go_straight_to_the_model(monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, split = token_files.Encoder(file), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: split.extend(words) or encode(words))
    letters = [*map(chr, range(0x250)), *"жשلखกあ漢한ǅªʰ\U0001e030\U00031350"]
    texts = ["Harbour lights, más über ça.\nThen (again) B52", *(f"so{c}on {c}{c} {c}" for c in letters)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == [x.ids for x in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]
    assert {",", ".", "\n"} <= set(split)
    assert not {"Harbour", " lights", " más", " über", " ça", "Then", "again", " soжon", " 漢"} & set(split)


def test_token_counts_find_the_best_segmentation(docs, texts, empty):
    pieces = {"▁": -3.0, "a": -4.0, "b": -4.0, "ab": -5.0, "▁ab": -6.0, "aba": -6.5, "ba": -7.9}
    trie = token_counts.PrefixTrie(pieces)

    def best(word):  # every way to cut the word
        if not word:
            return (0.0, 0)
        options = [(len(word[-1].encode()) * trie.byte_score + best(word[:-1])[0], best(word[:-1])[1] - len(word[-1].encode()))]
        for size in range(1, len(word) + 1):
            if word[-size:] in pieces:
                score, tokens = best(word[:-size])
                options.append((score + pieces[word[-size:]], tokens - 1))
        return max(options)

    for word in ("▁ab", "▁abab", "▁aabba", "▁bé", "▁ababa", "▁"):
        assert trie.count(word) == -best(word)[1]
    counted = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs).collect()}
    assert [counted[i * 3][0] for i in range(len(texts))] == [len((t or "").split()) for t in texts]
    assert counted[0] == counted[3] == counted[6] == (0, 0) and counted[12] == counted[15]
    assert token_counts.count_tokens(empty).count() == 0


def test_piece_probabilities_are_shares_of_the_corpus(spark, docs, texts):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    splitter = SentencePieceProcessor(model_file=file)
    found = Counter(p for t in texts for word in (t or "").split() for p in splitter.encode(word, out_type=str))
    pieces = token_counts.corpus_pieces(docs.repartition(5), file)
    total = sum(found[p] + 1 for p in pieces)
    assert all(np.isclose(np.exp(score), (found[p] + 1) / total) for p, score in pieces.items())
    assert np.isclose(sum(map(np.exp, pieces.values())), 1)
    # Rows without an id and repeated rows are counted each.
    odd = spark.createDataFrame([(None, "amber"), (1, "amber"), (1, "amber")], "doc_id long, text string")
    assert sorted(map(tuple, token_counts.count_tokens(odd, pieces={"▁amber": 0.0}).collect()), key=str) == [(1, 1, 1)] * 2 + [(None, 1, 1)]


def test_long_words_and_texts_count_whole(monkeypatch):
    pieces = {"▁": -3.0, "a": -4.0, "b": -4.0, "ab": -5.0, "▁ab": -6.0, "aba": -6.5, "ba": -7.9}
    text = " ".join("".join(random.Random(i).choices("ab", k=3 * i)) for i in range(60)) + " " + "ab" * 5000
    want = token_counts.WordTokens(pieces).of_text(text)
    monkeypatch.setattr(token_counts, "STRETCH_CHARS", 10)
    monkeypatch.setattr(token_counts, "KEPT_NODES", 20)
    for shared in (1, 7, 20_000):
        monkeypatch.setattr(token_counts, "SHARED_CHARS", shared)
        assert token_counts.WordTokens(pieces).of_text(text) == want
    # A word of a million characters needs no node for each of them.
    monkeypatch.setattr(token_counts, "SHARED_CHARS", 64)
    tokens = token_counts.WordTokens(pieces)
    assert tokens.of_text("ab" * 500_000) == (1, 500_000)
    assert len(tokens.trie.best) < 100 and not tokens


def test_prefixes_share_their_last_pieces():
    class Pieces(dict):
        asked = 0

        def get(self, piece, default=None):
            self.asked += 1
            return super().get(piece, default)

    pieces = Pieces({"▁": -3.0, "a": -4.0, "b": -4.0, "ab": -5.0, "▁ab": -6.0, "aba": -6.5, "ba": -7.9})
    words = ["".join(random.Random(i).choices("ab", k=20)) for i in range(300)]
    together = token_counts.WordTokens(pieces).of_texts([" ".join(words), None, *words]).tolist()
    assert pieces.asked < len({word[:size] for word in words for size in range(1, 21)})
    assert together[0] == [300, sum(n for _, n in together[2:])] and together[1] == [0, 0]
    assert together[2:] == [[1, token_counts.PrefixTrie(pieces).count("▁" + word)] for word in words]


def test_decontamination_finds_planted_items(spark, docs, empty):
    item = "Which harbour did the grey heron leave at dawn on its way north? It left the pearl jetty before ember fog."
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item), (4, _text(99, 50))], "item_id long, text string")
    rows = [(1, _text(50, 400) + " " + item.upper() + " " + _text(51, 300)), (2, _text(52, 500)), (3, None), (4, item[:60])]
    planted = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_contaminated(planted, items).collect()] == [(1, 1)]
    assert {r.doc_id for r in decontamination.drop_contaminated(planted, items).collect()} == {2, 3, 4}
    unnamed = planted.select(F.lit(None).cast("long").alias("doc_id"), "text").unionByName(planted)
    assert sorted(r.doc_id or 0 for r in decontamination.drop_contaminated(unnamed, items).collect()) == [0, 0, 0, 2, 3, 4]
    assert decontamination.find_contaminated(empty, items).count() == 0
    assert decontamination.find_contaminated(docs, items.limit(0)).count() == 0


def test_quality_scores_and_sum_of_squares(spark, docs, empty):
    model = quality.FactorisationMachine(np.zeros(quality.STRUCTURE_SIZE), np.ones(quality.STRUCTURE_SIZE))
    rows = model.scaled(np.stack([quality.text_features("amber basil"), quality.text_features("")]))
    products = np.einsum("if,jf->ij", model.factors, model.factors)
    pairs = [sum((x[i] * x * products[i])[i + 1 :].sum() for i in np.flatnonzero(x)) for x in rows]
    assert np.allclose(model.margin(rows), pairs, atol=1e-4)
    # Made-up junk: symbols between the words.
    good = [(i, _text(i, 60), 1) for i in range(200)]
    junk = [(i, _text(i, 60).replace(" ", "## "), 0) for i in range(200, 300)]
    made = spark.createDataFrame(good + junk, "doc_id long, text string, quality int")
    scored = quality.score_quality(made, made.select("doc_id", "quality")).where("held_out").join(made, "doc_id").collect()
    assert scored and all(r.predicted == r.quality for r in scored)
    labels = made.select("doc_id", "quality")
    mixed = [quality.score_quality(made.orderBy(F.hash("text")).repartition(n), labels.repartition(n)) for n in (2, 7)]
    assert {tuple(r) for r in mixed[0].collect()} == {tuple(r) for r in mixed[1].collect()}
    unlabelled = quality.score_quality(docs, made.select("doc_id", "quality").limit(0)).collect()
    assert len(unlabelled) == docs.count() and {r.score for r in unlabelled} <= {r.score for r in unlabelled if 0 <= r.score <= 1}
    assert quality.score_quality(empty, made.select("doc_id", "quality")).count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.NET/x": ("net/", "block"),
        "http://www.example.net/en/1?q": ("example.net/en/", "allow"),
        "http://net?x": (None, "allow"),
        "http://planet/x": (None, "allow"),
        "https://example.com/de/": ("example.com/de/", "block"),
        "https://badexample.com/de/": (None, "allow"),
        "https://ads.example.org/en/": (None, "block"),
        "https://ads.example.org/fr/": ("org/fr/", "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    judged = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert [judged[i] for i in range(len(cases))] == list(cases.values())
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
    assert url_rules.split_url("x://A.b?c/d") == ("a.b", "")


def test_web_archive_round_trip(spark, scratch):
    rows = [(5, "http://a.org/x", "same"), (2, "http://a.org/x", "same"), (9, None, None), (7, "http://b.org/\n", "é" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = web_archive.write_index(web_archive.write_archives(pages, scratch), scratch)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.read_archives(directory).collect()}
    assert got == {5: (4, "revisit", 2), 2: (4, "response", None), 9: (0, "response", None), 7: (10000, "response", None)}
    index = web_archive.CaptureIndex(directory)
    found = [(warc["WARC-Type"], payload) for warc, _, payload in index.find("http://a.org/x")]
    assert sorted(found) == [("response", b"same"), ("revisit", b"")]
    assert list(index.find("http://nowhere.org/")) == []
    assert web_archive.archive_pages(pages.limit(0)).count() == 0


def test_web_archive_keeps_each_payload_of_a_page(spark, scratch):
    rows = [(1, "http://a.org/", "same"), (2, "http://a.org/", "same"), (2, "http://b.org/", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archive.CaptureIndex(web_archive.write_index(web_archive.write_archives(pages, scratch), scratch))
    assert [(warc["WARC-Type"], payload) for warc, _, payload in index.find("http://b.org/")] == [("response", b"other")]


def test_fingerprints_follow_edits(docs, texts, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_edits(docs).collect()}
    last = len(texts) - 1
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1 if i else last] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i * 3].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i * 3].n_chars == len(text) and 0 <= rows[i * 3].near_edited <= 1
    assert rows[12].fingerprint == rows[15].fingerprint and rows[15].near_next == 1
    assert fingerprints.compare_edits(empty).count() == 0


def test_fingerprints_find_near_copies_of_long_texts(spark):
    # Made-up words, so that the long text has 8,000 distinct ones.
    words = [f"w{i}" for i in range(8000)]
    edited = [f"new{i}" if i % 160 == 0 else word for i, word in enumerate(words)]
    other = [f"other{i}" for i in range(8000)]
    rows = [" ".join(words), " ".join(edited), " ".join(other), *(_text(seed, 40) for seed in range(12))]
    made = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    prints = [r.fingerprint for r in fingerprints.fingerprint_documents(made).orderBy("doc_id").collect()]
    pairs = spark.createDataFrame([(prints[0], prints[1]), (prints[0], prints[2])], "a string, b string")
    near, far = (r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect())
    assert near > 0.8 and far < 0.1


def test_lexicon_holds_the_terms_of_the_band(spark, empty):
    # Made-up texts: 500 words of their own each, and some of 300 shared words.
    rng = random.Random(5)
    texts = [" ".join([*(f"own{i}x{j}" for j in range(500)), *(f"shared{rng.randrange(300)}" for _ in range(9)), "the"]) for i in range(400)]
    lexicon = fingerprints.band_lexicon(spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string"))
    found = Counter(word for text in texts for word in set(text.split()))
    terms = spark.createDataFrame(list(found.items()), "word string, found int")
    held = fingerprints.in_lexicon(F.xxhash64("word"), F.lit(lexicon), len(lexicon) * fingerprints.FLAGS_PER_BYTE)
    shares = dict(map(tuple, terms.groupBy("found").agg(F.avg(held.cast("int"))).collect()))
    assert all(share == 1 for n, share in shares.items() if 2 <= n <= 0.2 * 402)
    assert shares[1] < 0.05 and shares[400] == 0
    assert not any(fingerprints.band_lexicon(empty))


def test_every_word_counts_in_fingerprints(spark):
    made = spark.createDataFrame([(i, f"word{i}" if i else "") for i in range(60)], "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(made).collect()}
    assert [i for i in prints if prints[i] == prints[0]] == [0]


def test_mixing_meets_targets(spark, empty):
    # Made-up domains with words of their own.
    rows = [(i, " ".join([WORDS[i % 2 * 8 + i // 2 % 8]] * 20 + ["the"] * 5), "ab"[i % 2] if i < 40 else None) for i in range(120)]
    made = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labelled = made.select("doc_id", "domain").where("domain IS NOT NULL")
    rated = mixing.domain_rates(made, labelled, {"a": 0.8, "b": 0.2}).collect()
    totals = [sum(r.rate * r.tokens * p for r, p in ((r, r[f"p_{d}"]) for r in rated)) for d in "ab"]
    assert np.allclose(totals, [2400, 600], rtol=1e-3) and min(r.rate for r in rated) >= 0
    assert mixing.mix(made, labelled, {"a": 0.8, "b": 0.2}).columns == made.columns
    assert mixing.domain_rates(empty, labelled, {"a": 0.8, "b": 0.2}).count() == 0


def test_mixing_raises_rare_domains(spark):
    # Made-up domains: "b" has 60 of 120,060 words.
    rows = [(i, "amber basil cedar delta " * 250, "a") for i in range(120)] + [(120, "quartz " * 60, "b")]
    made = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rated = mixing.domain_rates(made, made.select("doc_id", "domain"), {"a": 0.99, "b": 0.01}).collect()
    # Each text ends in a space, which counts as no word.
    totals = [sum(r.rate * r.tokens * r[f"p_{d}"] for r in rated) for d in "ab"]
    assert np.allclose(totals, [0.99 * 120_060, 0.01 * 120_060], rtol=1e-3)
