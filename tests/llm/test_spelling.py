"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from riskfold.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_letters, min_count, ratio=5):
    seen = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in seen.items() if len(w) >= min_letters and n >= min_count}
    near = {w: sorted((-words[v], v) for v in words if one_edit(w, v)) for w in words}
    form = {w: v[0][1] if v and -v[0][0] >= ratio * words[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def some_texts(seed: int, letters: str, longest: int) -> list[str]:
    dice = random.Random(seed)
    words = ["".join(dice.choices(letters, k=dice.randint(1, longest))) for _ in range(300)]
    return [" ".join(dice.choices(words, [1 / (i + 1) ** 1.5 for i in range(300)], k=200)) for _ in range(20)]


@pytest.mark.parametrize("letters, longest, block", [("abC", 7, 64), ("abé", 9, 1 << 15), ("a", 30, 100)])
def test_equals_comparison_of_all_words(spark, monkeypatch, letters, longest, block):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block)  # small blocks cut the halves that many words share
    texts = [*some_texts(longest, letters, longest), None, "", "123 ..."]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling.group_spellings(documents, min_letters=2, min_count=1).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(texts, 2, 1)


def test_chains_ties_and_limits(spark):
    # Made up for the test: each spelling is five times as frequent as the one before it.
    texts = ["colour " * 125 + "colours " * 25 + "colurs " * 5, "spelling " * 10 + "spellinx spellino " * 50, "letter " * 4]
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: r for r in spelling.group_spellings(documents).collect()}
    assert set(found) == {"colour", "colours", "colurs", "spelling", "spellinx", "spellino"}
    assert (found["colurs"].form, found["colurs"].root, found["colurs"].form_n) == ("colours", "colour", 25)
    assert found["colour"].form is None and found["colour"].root == "colour" and found["colour"].n_near == 1
    assert found["spelling"].form == "spellino" and found["spelling"].n_near == 2


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 50_000
    documents = spark.createDataFrame([(f"{long} {long}c {long[:-1]}",)], "text string")
    found = {len(r.word): r.n_near for r in spelling.group_spellings(documents, min_count=1).collect()}
    assert found == {100_000: 2, 100_001: 1, 99_999: 1}
    assert spelling.group_spellings(documents.limit(0)).collect() == []
