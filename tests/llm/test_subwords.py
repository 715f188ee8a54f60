"""Sampled subword encoding: exact round trips, reproducible draws, right odds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from riskfold.llm import subwords

TEXTS = ["Hello world", "", " two  spaces ", "tab\tand\nnew lines\n\n", "▁ mark", "日本語 と emoji 🎉", "a" * 500, "\x00\x01", "ñandú " * 50, None]


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.load(subwords.model_bytes(), 2.0)


def test_round_trip_and_reproducible(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (0, "Hello world", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    encoded = subwords.encode(documents)
    first = encoded.collect()
    assert all(r.lossless for r in first)
    again = {(r.doc_id, tuple(r.pieces)) for r in subwords.encode(documents.repartition(5)).collect()}
    assert {(r.doc_id, tuple(r.pieces)) for r in first} == again
    texts = sorted((r.doc_id or -1, r.text) for r in subwords.decode(encoded).collect())
    assert texts == sorted((i or -1, t or "") for i, t, _ in rows)
    other = {r.doc_id: r.pieces for r in subwords.encode(documents, seed=1).collect()}
    assert any(other[r.doc_id] != r.pieces for r in first)


def test_parts_of_a_long_text_change_nothing(vocabulary):
    text = " ".join(TEXTS[i % 9] for i in range(60)).encode()
    whole = subwords.encode_text(text, 5, vocabulary)
    for part in (10, 333):
        assert (subwords.encode_text(text, 5, vocabulary, part) == whole).all()


def test_samples_follow_the_weights(vocabulary):
    """Shares of sampled segmentations of one word against all its segmentations, weighed by hand."""
    word = b" then"
    odds = Counter()
    by_text = {}
    for i, t in enumerate(vocabulary.texts):
        by_text.setdefault(t, []).append(i)

    def walk(at, taken, weight):
        if at == len(word):
            odds[tuple(taken)] += weight
        for end in range(at + 1, len(word) + 1):
            for i in by_text.get(word[at:end], []):
                walk(end, [*taken, i], weight * vocabulary.weights[i])

    walk(0, [], 1.0)
    count = 20_000
    drawn = Counter(tuple(x) for x in subwords.encode_batch([word] * count, np.arange(count, dtype=np.uint64), vocabulary))
    total = sum(odds.values())
    assert len(drawn) > 2
    for taken, weight in odds.items():
        assert abs(drawn[taken] / count - weight / total) < 0.02


def test_long_units_and_runs_of_spaces_use_all_pieces(vocabulary):
    """Pieces that cross byte 32 of a string without spaces, whole characters and runs of spaces are drawn."""
    for text, inside in ((" " + "x" * 28 + "information" * 3, None), (" " + "日本人中国大学" * 20, "日本人中国大学"), ("     return", "    ")):
        data = text.encode()
        drawn = subwords.encode_batch([data] * 300, np.arange(300, dtype=np.uint64), vocabulary)
        assert all(b"".join(vocabulary.texts[i] for i in ids) == data for ids in drawn)
        ends = [np.cumsum(vocabulary.lengths[ids]) for ids in drawn]
        if inside is None:
            assert any(32 not in x for x in ends) and any(64 not in x for x in ends)
        elif inside.isspace():
            assert any(vocabulary.texts[i].isspace() and len(vocabulary.texts[i]) > 1 for ids in drawn for i in ids)
        else:
            # Every character with a piece of its own is drawn whole at some time, wherever it stands.
            whole = {(int(e) - len(vocabulary.texts[i])) for ids, x in zip(drawn, ends) for i, e in zip(ids, x) if len(vocabulary.texts[i]) >= 3}
            known = {t for t in vocabulary.texts if len(t) == 3}
            assert whole >= {1 + 3 * k for k, c in enumerate(text[1:]) if c.encode() in known} != set()


def test_long_units_follow_the_weights(vocabulary):
    """How often a piece ends at each byte of a long string, against forward and backward sums over the whole string."""
    data = b" " + b"informationsystemsandthenationalunderstanding" * 2
    by_text = {}
    for i, t in enumerate(vocabulary.texts):
        by_text[t] = by_text.get(t, 0) + vocabulary.weights[i] * (len(t) > 0)
    forward, backward = [1.0] + [0.0] * len(data), [0.0] * len(data) + [1.0]
    for end in range(1, len(data) + 1):
        forward[end] = sum(forward[at] * by_text.get(data[at:end], 0) for at in range(end))
    for at in reversed(range(len(data))):
        backward[at] = sum(backward[end] * by_text.get(data[at:end], 0) for end in range(at + 1, len(data) + 1))
    count, seen = 10_000, np.zeros(len(data) + 1)
    for ids in subwords.encode_batch([data] * count, np.arange(count, dtype=np.uint64), vocabulary):
        seen[np.cumsum(vocabulary.lengths[ids])] += 1
    expected = np.array(forward[1:]) * backward[1:] / forward[-1]
    assert np.abs(seen[1:] / count - expected).max() < 0.025


def test_empty_table(spark):
    assert subwords.encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0
