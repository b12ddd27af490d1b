"""Token alignment against the libraries' own ids and all pairs of overlapping tokens."""

import json
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketlab.llm import token_alignment
from basketlab.llm.perfect_hash import PerfectHash

TEXTS = [
    "Plain words, twice: plain words.", "  two  spaces \t tab\n\nlines  ", "", None, "▁marker ▁▁ and ▁", "é é ﬁ 漢字 🙂‍🙂 \u0085x",
    "<|endoftext|> <s> </s> <0x41> it's", "x" * 20_000, " ", "\n \n", "a b 　c", "Plain words, twice: plain words.", "abc ", "1234 5678 antidisestablishment",
]


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()


def byte_strings(characters):
    """What the byte-level file's tokens stand for, by the tokenizer's own decoder of bytes."""
    keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in keep} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in keep)}
    return bytes(table[c] for c in characters)


def plain_alignment(texts):
    """Groups and links of each text, from all pairs of its tokens."""
    one, two = Tokenizer.from_str(read("byte_bpe_50k.json").decode()), sentencepiece.SentencePieceProcessor(model_proto=read("piece_bpe_32k.model"))
    one.encode_special_tokens = True
    for text in texts:
        a = [(i, byte_strings(one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i in two.encode(text or "") for p in [two.id_to_piece(i)]]
        if not text or any(b"".join(token for _, token in side) != (" " + text).encode() for side in (a, b)):
            yield [], [], "", 0, []
            continue
        ends = [np.cumsum([len(token) for _, token in side]).tolist() for side in (a, b)]
        spans = [[(end - len(token), end) for (_, token), end in zip(side, own)] for side, own in zip((a, b), ends)]
        links = [(i, j) for (i, _), (s, e) in zip(a, spans[0]) for (j, _), (t, f) in zip(b, spans[1]) if s < f and t < e]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for (i, _), (s, e) in zip(side, own) if start <= s and e <= end) for side, own in zip((a, b), spans)))
            start = end
        yield a, b, ";".join(groups), len(groups), links


@pytest.mark.parametrize("shard_pairs", [1 << 20, 40])
def test_alignment_equals_all_pairs(spark, monkeypatch, tmp_path, shard_pairs):
    monkeypatch.setattr(token_alignment, "SHARD_PAIRS", shard_pairs)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)  # so that vectors are added up in a tree
    texts = [text if text is None or len(text) < 1000 else text[:500] for text in TEXTS]
    docs = spark.createDataFrame([(i, t, "kept", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_a double").repartition(5)
    got = token_alignment.align_tokens(docs, read("byte_bpe_50k.json").decode(), read("piece_bpe_32k.model"), str(tmp_path / "pairs"))
    assert got.columns == ["doc_id", "ids", *token_alignment.COUNTS, "groups"]
    expected = list(plain_alignment(texts))
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for r in got.collect():
        a, b, groups, n_groups, links = expected[r.doc_id]
        found = sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links)
        assert tuple(r) == (r.doc_id, "kept", len(a), len(b), n_groups, len(links), *found, groups)


def test_alignment_of_long_texts_and_of_none(spark, tmp_path):
    docs = spark.createDataFrame([("ab " * 200_000,)], "said string")
    files = read("byte_bpe_50k.json").decode(), read("piece_bpe_32k.model")
    row = token_alignment.align_tokens(docs, *files, str(tmp_path / "long"), "said").first()
    assert row.n_groups >= 200_000 and row.n_links >= row.n_groups
    assert token_alignment.align_tokens(docs.limit(0), *files, str(tmp_path / "none"), "said").count() == 0


def test_ids_must_have_the_order_of_the_merges():
    model = json.loads(read("byte_bpe_50k.json"))
    model["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="order of the merges"):
        token_alignment.byte_level_ranks(json.dumps(model))


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_perfect_hash_gives_each_key_its_own_index(size):
    keys = np.random.default_rng(size).permutation(10 * size)[:size].astype(np.int64)
    index = PerfectHash.of(keys)
    assert sorted(index.find(keys).tolist()) == list(range(size))
    others = PerfectHash(index.sizes, index.words).find(np.setdiff1d(np.arange(10 * size), keys))
    assert ((others >= -1) & (others < max(size, 1))).all()
