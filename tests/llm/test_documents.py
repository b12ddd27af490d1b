"""Corpus operators over documents, against plain restatements on small made-up texts."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from basketlab.llm import decontamination, language_id, ngram_model, pii, simhash, toxicity
from basketlab.llm.graph import connected_components

SCHEMA = "doc_id long, text string, component string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, nulls, empty texts and columns with clashing names."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 1, 2, 40, 200]))) for _ in range(60)]
    texts += [texts[-1], texts[-1] + " end", texts[-2].upper(), None, None, "", " \n\t ", "x" * 200_000]
    return spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(texts)], SCHEMA).cache()


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, pairs):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_near_duplicates_equal_all_pairs(spark, docs):
    prints = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, near)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], expected[i]) for i in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_links_connect_crowded_fingerprints(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "CELL_ROWS", 16)  # so that index entries are cut into blocks
    draw = random.Random(max_bits)
    values = {0, -1, 2**63 - 1}
    for centre in (draw.getrandbits(63), -draw.getrandbits(63)):
        values |= {centre ^ sum({1 << draw.randrange(63) for _ in range(draw.randrange(6))}) for _ in range(120)}
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits]
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits).collect()
    assert smallest_reachable(values, [tuple(r) for r in links]) == smallest_reachable(values, near)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_benchmark_passages_equal_a_plain_search(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 40)  # so that windows come in several blocks
    rows = docs.collect()
    long = [r.text for r in rows if r.text and r.text.count(" ") > 100]
    items = [(1, " ".join(long[0].split()[5:30])), (1, " ".join(long[0].split()[5:30])), (20, long[1].upper() + "!"), (3, "w1 w2"), (None, long[2]), (5, None), (6, "--")]
    words = lambda text: re.findall(r"[0-9a-z]+", (text or "").lower())
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12)) if own else ():
            windows.setdefault(tuple(own[i : i + 13]), set()).update([] if item is None else [str(item)])
    got = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "text", "component", "n_words", "n_hit", "item_ids", "contaminated"]
    for r in got.collect():
        own, hit, found = words(r.text), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert not decontamination.find_benchmark_text(docs, nothing).where("n_hit > 0").count()


# Made-up personal data: reserved domains, test card numbers and sample IBANs.
PERSONAL = [
    ("é mail a.b@x.example.com_c@y.example, now", "email:7:24,email:24:36"),
    ("1.2.3.4.5.6.7.8 and 1.2.3.256", "ip:0:7,ip:8:15"),
    ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", "card:5:24"),
    ("call +1 (202) 555-0143.", "phone:5:22"),
    ("iban GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32", "iban:5:32"),
    ("ssn 123-45-6789", "national_id:4:15"),
    ("part 123-45-6789", ""),
    (None, ""),
    ("", ""),
    ("1" * 100_000 + " " + "a" * 100_000, ""),
    ("DE89370400440532013000 BIC COBADEFFXXX", "iban:0:22"),
    ("paid to FR14 2004 1010 0505 0001 3M02 606 2024", "iban:8:41"),
]


def test_personal_data_spans_and_masks(spark):
    texts = spark.createDataFrame([(i, t, e, "kept") for i, (t, e) in enumerate(PERSONAL)], "i int, text string, expected string, kind string")
    found = texts.select("text", "expected", pii.personal_data("text").alias("found")).collect()
    for r in found:
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.found) == r.expected
    masked = {r.i: r.text for r in pii.mask_personal_data(texts).collect()}
    assert masked[0] == "é mail [EMAIL][EMAIL], now" and masked[3] == "call [PHONE]." and masked[7] is None
    assert masked[9] == PERSONAL[9][0]


BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value, digits: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value, digits: all(int(part) <= 255 for part in value.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda value, digits: 14 <= len(digits) <= 19 and luhn(digits)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 10 <= len(digits) <= 15),
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal_data(text):
    found = []
    for place, (kind, pattern, valid) in enumerate(BASE):
        for match in re.finditer(pattern, text or ""):
            if valid(match[0], re.sub("[^0-9]", "", match[0])):
                found.append((match.start(), place, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_equals_plain_patterns_on_random_texts(spark):
    # Made-up pieces of addresses and numbers in any order; the card number is a test number.
    draw = random.Random(8)
    signs = [*"0123456789", " ", "-", ".", "+", "(", "@", "a", "é", "4111 1111 1111 1111", "10.0.0.1", "x.y@example.com", " +1 202 555-0143 "]
    texts = ["".join(draw.choices(signs, k=draw.choice([3, 20, 60]))) for _ in range(1500)]
    texts += ["".join(draw.choices("0123456789 -", k=40)) for _ in range(500)]
    texts.append(" ".join(draw.choices(["12", "345", "x.y@example.com", "4111 1111 1111 1111,"], k=1000)))  # more than a block
    rows = spark.createDataFrame([(text, i, i) for i, text in enumerate(texts)], "text string, personal_data int, masked_spans int")
    got = rows.select("text", pii.personal_data("text").alias("found")).collect()
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.found if s.kind in pii.ALWAYS_KEPT] == plain_personal_data(r.text)
    masked = pii.mask_personal_data(rows).collect()
    for r, before in zip(masked, got):
        expected, after = "", 0
        for span in before.found:
            if span.start >= after:
                expected += before.text[after : span.start] + f"[{span.kind.upper()}]"
            after = max(after, span.end)
        assert r.text == expected + before.text[after:]
    assert [(r.personal_data, r.masked_spans) for r in masked] == [(i, i) for i in range(len(texts))]


def test_texts_full_of_numbers_take_seconds(spark):
    numbers = " ".join(str(i * 7919 % 100_000) for i in range(200_000))
    mails = " ".join(f"u{i}@example.com" for i in range(10_000))
    rows = spark.createDataFrame([(numbers,), (mails,)], "text string")
    start = time.monotonic()
    assert [r.n for r in rows.select(F.size(pii.personal_data("text")).alias("n")).collect()] == [0, 10_000]
    assert pii.mask_personal_data(rows).where("text LIKE '%[EMAIL] [EMAIL]'").count() == 1
    assert time.monotonic() - start < 60


def test_languages_are_told_apart(spark):
    # Made-up languages: each draws its words from other letters.
    draw = random.Random(1)
    word = lambda letters: "".join(draw.choices(letters, k=draw.randint(2, 8)))
    rows = [(lang, " ".join(word(letters) for _ in range(40))) for lang, letters in (("aa", "abcde"), ("bb", "defgh")) for _ in range(30)]
    odd = [(None, "abc"), ("aa", None), ("bb", ""), ("aa", "123 ²!")]
    texts = spark.createDataFrame(rows + odd, "lang string, text string")
    profiles = language_id.learn_profiles(texts, "lang", "text")
    got = texts.select("lang", "text", language_id.identify("text", profiles).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in got[:60])
    assert [r.found.lang for r in got[60:]] == ["aa", "und", "und", "und"]
    assert language_id.learn_profiles(texts.limit(0), "lang", "text") == {}
    assert texts.select(language_id.identify("text", {})["lang"]).distinct().collect() == [("und",)]


def test_unlabelled_documents_are_kept(spark):
    rows = [(1, "Plain words", None), (2, "漢字", None), (3, None, None), (4, "12 + 3!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [(1, "Plain words", None), (2, "漢字", None)]


def test_toxicity_on_held_out_texts(spark):
    # Made-up insult stems with changing endings among harmless words.
    draw = random.Random(2)
    plain = ["".join(draw.choices("aeionst", k=5)) for _ in range(200)]
    rows = []
    for i in range(400):
        words, toxic = draw.choices(plain, k=draw.choice([5, 50, 400])), i % 4 == 0
        if toxic:
            words[draw.randrange(len(words))] = "grobnik" + draw.choice(["a", "et", "o"])
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(400, None, 0), (401, "", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = texts.select("doc_id", "toxic")
    model = toxicity.learn_toxicity(texts.drop("toxic"), labels.where("doc_id < 300"))
    got = texts.select("doc_id", "toxic", toxicity.toxicity("text", model).alias("score")).where("doc_id >= 300").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in got)
    none = toxicity.learn_toxicity(texts.drop("toxic"), labels.limit(0))
    assert texts.select(F.max(toxicity.toxicity("text", none))).first()[0] < 0.01


def test_ngram_scores_equal_plain_counts(spark, docs, tmp_path):
    learnt = docs.where("doc_id % 3 > 0").select("text")
    model = ngram_model.learn_ngrams(learnt, f"{tmp_path}/model")
    tokens = lambda text: (text or "").lower().split() + [""]
    counts = {}
    for r in learnt.collect():
        for token in tokens(r.text):
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    got = ngram_model.score_texts(docs.drop("n_words"), model).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == len(texts)
    for r in got:
        own = tokens(texts[r.doc_id])
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score)
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
    empty = ngram_model.learn_ngrams(learnt.limit(0), f"{tmp_path}/empty")
    assert empty.tokens == 0 and ngram_model.score_texts(docs, empty).count() == len(texts)


def test_pairs_seen_twice_count_in_any_corpus(spark, tmp_path):
    filler = spark.range(64).select(F.repeat(F.lit("x "), 100_000).alias("text"))
    rare = spark.createDataFrame([("red fox",), ("red fox",), ("old",), ("old",)], "text string")
    model = ngram_model.learn_ngrams(filler.union(rare), f"{tmp_path}/model")
    got = {r.text_id: r for r in ngram_model.score_texts(spark.createDataFrame([(1, "red fox"), (2, "fox red")], "text_id int, text string"), model).collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score)
    assert got[1].score > got[1].base_score + 8 and got[1].score > got[2].score + 5


def test_ngram_scores_equal_interpolated_probabilities(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 40)  # so that there are several shards
    texts = ["a b c a b d", "a b c", "b c a", "d a b c a", "e"] * 2
    rows = spark.createDataFrame(list(enumerate([*texts, "a b z", "c a b c"])), "i int, text string")
    model = ngram_model.learn_ngrams(rows.where("i < 10").select("text"), f"{tmp_path}/model")
    assert model.shards > 1
    counts = {}
    for text in texts:
        own = [*text.split(), ""]
        for size in (1, 2, 3):
            for i in range(len(own) - size + 1):
                counts[tuple(own[i : i + size])] = counts.get(tuple(own[i : i + size]), 0) + 1
    single = {gram: n for gram, n in counts.items() if len(gram) == 1}

    def p(gram):
        if len(gram) == 1:
            return (single.get(gram, 0) + 0.5) / (sum(single.values()) + 0.5 * (len(single) + 1))
        after = {g: n for g, n in counts.items() if len(g) == len(gram) and g[:-1] == gram[:-1] and n >= 2}
        seen = {g: (n - 0.9) / counts[g[:-1]] for g, n in after.items()}
        return seen.get(gram, 0) + max(1 - sum(seen.values()), 1e-6) * p(gram[1:])

    for r in ngram_model.score_texts(rows.withColumnRenamed("text", "said").withColumn("kept", F.col("said")), model, "said").collect():
        own = [*r.kept.split(), ""]
        assert r.score == pytest.approx(sum(np.log10(p(tuple(own[max(0, i - 2) : i + 1]))) for i in range(len(own))), abs=0.01)


def test_tokens_of_a_slice_equal_those_of_its_copy():
    texts = pa.array([f"W{i} b " * (i % 5) for i in range(5000)])
    for at in (0, 2000, 4000):
        part = texts[at : at + 2000]
        hashes, starts = ngram_model.tokens_of(part)
        assert np.diff(starts).tolist() == [len(text.split()) + 1 for text in part.to_pylist()]
        assert (hashes == ngram_model.tokens_of(pa.array(part.to_pylist()))[0]).all()
