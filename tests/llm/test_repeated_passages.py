"""Removal of repeated passages against comparing all byte strings; all texts are made up for the test."""

import random
from collections import Counter

from tickstats.llm.repeated_passages import remove_repeated_passages


def plain_version(texts, length):
    raws = [(t or "").encode() for t in texts]
    counts, out = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1)), []
    for r in raws:
        gone = set()
        for i in range(len(r) - length + 1):
            if counts[r[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append((len(r), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(r) if i not in gone)))
    return out


def corpus(rng, length):
    letters = lambda n: "".join(rng.choices("abé ", k=n))
    shared = [letters(length + rng.choice([-3, -2, -1, 0, 1, 5, 60, 300])) for _ in range(12)]
    texts = [None, "", "short", "a" * 900, "ab " * 400, letters(length), *["a copy in full " * 2 + letters(700)] * 3]
    for _ in range(60):
        pieces = [rng.choice(shared) if rng.random() < 0.5 else letters(rng.randrange(200)) for _ in range(rng.randrange(1, 6))]
        texts.append("".join(pieces))
    edited = letters(900)
    return texts + [edited[:k] + "X" + edited[k + 1:] for k in rng.sample(range(900), 8)]


def test_equals_comparing_all_byte_strings(spark):
    for length in (40, 97):
        texts = corpus(random.Random(length), length)
        docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, spans string")
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs, length=length).collect()}
        assert found == dict(enumerate(plain_version(texts, length)))


def test_odd_rows(odd, empty):
    assert remove_repeated_passages(empty).isEmpty()
    found = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeated_passages(odd).collect())
    assert found == [(1, 0, 0), (2, 0, 0), (3, 4, 0), (4, 3, 0), (4, 3, 0), (5, 15000, 15000), (6, 30, 0), (7, 38, 0)]
