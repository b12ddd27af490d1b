"""The filter audit against filters applied one after the other."""

from itertools import permutations

import numpy as np

from basketlab.llm import filter_audit

# Made-up texts: long and short, repetitive, with capitals and with forbidden signs.
LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = [
    (0, LONG, "en"), (1, LONG, "en"), (1, LONG, None), (2, LONG + " $", "de"), (3, "a " * 300, "en"), (4, "A B C", None),
    (5, None, "en"), (6, "", "de"), (7, LONG.upper(), "en"), (8, LONG + "\v\tx", ""), (9, "x" * 100_000, "de"), (None, LONG, "de"),
]
LABELS = [(0, 1, 0), (1, 1, None), (1, 0, 1), (2, 1, 1), (4, None, 1), (5, 0, 1), (None, 1, 1)]


def failed_filters(rows):
    texts = [text or "" for _, text, _ in rows]
    for (doc_id, _, _), text in zip(rows, texts):
        words = text.split()
        smaller = [i for (i, _, _), other in zip(rows, texts) if other == text and i is not None]
        yield "".join(letter for letter, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and min(smaller) < doc_id,
        }.items() if fails)


def test_audit_equals_filters_applied_in_turn(spark):
    docs = spark.createDataFrame([(*row, "kept") for row in TEXTS], "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    expected, removed_by = {}, {}
    good, toxic = {0, 1, 2}, {1, 2, 4, 5}
    failed = list(failed_filters(TEXTS))
    for part in ("", "de", "en"):
        own = [(doc_id, fails) for (doc_id, _, lang), fails in zip(TEXTS, failed) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                fails = sum(letter in row[1] for row in own)
                alone = sum(row[1] == letter for row in own)
                lost = [sum(row[0] in marked for row in gone) for marked in (good, toxic)]
                expected[part, order, step] = (len(left), len(gone), fails - len(gone), alone, *lost)
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
    got = filter_audit.audit_documents(docs, labels).collect()
    assert len(got) == len(expected) == 3 * 120 * 5
    for r in got:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == removed_by[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_documents(docs.limit(0), labels).count() == 0


def test_popcounts_equal_bit_counts():
    draw = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 1000):
        words = draw.integers(0, 2**32, size, dtype=np.uint32)
        expected = [sum(int(word) >> bit & 1 for word in words) for bit in range(32)]
        assert filter_audit.positional_popcounts(words).tolist() == expected
