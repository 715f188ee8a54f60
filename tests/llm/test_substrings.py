"""Repeated passages against a brute-force search for all strings of 50 bytes."""

from __future__ import annotations

import random

import numpy as np

from riskfold.llm import substrings
from tests.llm.test_text_rules import invented_texts


def test_repeated_passages(spark):
    rng = random.Random(6)
    passage = "A passage of more than fifty bytes, with é, that several documents share in full or in part. " * 2
    texts = invented_texts(50, 8) + [None, "", "a" * 300, "b" + "a" * 170, "short", "xy" * 200]
    texts += [t[: (k := rng.randrange(len(t) + 1))] + passage[rng.randrange(90) : rng.randrange(95, 190)] + t[k:] for t in invented_texts(25, 3)]
    rows = [(rng.randrange(70), t) for t in texts] + [(None, passage)]
    holders: dict[bytes, int] = {}
    for doc, text in rows:
        data, doc = (text or "").encode(), -1 if doc is None else doc
        for i in range(len(data) - 49):
            holders[data[i : i + 50]] = min(doc, holders.get(data[i : i + 50], doc))
    expected = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if holders[data[i : i + 50]] < (-1 if doc is None else doc):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 7):
        found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_repeated(documents.repartition(parts), buckets=5).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[2] > 0 for r in expected) > 20


def test_empty_table(spark):
    assert substrings.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_different_runs_of_several_documents_are_compared():
    texts = [b"same", b"same", b"alone", b"left", b"right", b"right"]
    copies, order = substrings.undecided(texts, np.array([5, 5, 9, 7, 7, 7], np.uint64), np.array([4, 2, 3, 1, 6, 8]))
    assert copies.tolist() == [True, False, False, False, False, True]
    assert order.tolist() == [3, 4]


def test_prefix_ranks_follow_the_order_of_suffixes():
    data = b"to be or not to be or to be"
    for length in (1, 3, 8, 9, 12, 20, 40):
        prefixes = [data[i : i + length] for i in range(len(data) - length + 1)]
        places = {p: i for i, p in enumerate(sorted(set(prefixes)))}
        assert substrings.prefix_ranks(np.frombuffer(data, np.uint8), length).tolist() == [places[p] for p in prefixes]
