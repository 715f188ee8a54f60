"""Corpus operators held against plain Python over small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from riskfold.llm import contamination, lines, neardup, quality, words

SCHEMA = "doc_id long, text string, lang string, n_lines int"


def invented_texts(count: int = 60, seed: int = 1) -> list[str]:
    """Invented texts: copies, changed copies, shared lines, upper case, accents, blanks."""
    rng = random.Random(seed)
    vocabulary = ["alpha", "Bêta", "gamma", "delta", "ÉCOLE", "ß", "x1", "über", "don't", "##", "l'eau"] + [f"w{i}" for i in range(40)]
    shared = ["  This line is on many pages. ", "this line is on many pages.\t", "Ein Satz, der öfter steht!", "short", ""]
    texts = []
    for _ in range(count):
        kind = rng.random()
        if kind < 0.35 and texts:
            tokens = re.split(r"( )", rng.choice(texts))
            for _ in range(rng.randint(0, 4)):
                tokens[rng.randrange(len(tokens))] = rng.choice(vocabulary)
            texts.append("".join(tokens))
        else:
            body = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(rng.randint(1, 5))]
            texts.append("\n".join(x for pair in zip(body, rng.choices(shared, k=len(body))) for x in pair))
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = [*invented_texts(), None, "", "\n", "\x0b ", "word", "a b c", "A B C", "long " * 30_000]
    made = [(i * 7 % 101, t, "en", 5) for i, t in enumerate(texts)]
    return [*made, made[3], made[3], (None, texts[0], None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokens(text):
    folded = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def test_word_hashes_agree_with_words_across_windows(monkeypatch):
    text = " ".join(invented_texts(20, 5))
    expected = tokens(text)
    for window in (1 << 20, 64):
        monkeypatch.setattr(words, "WINDOW", window)
        starts, ends, hashes = words.words(text.encode())
        found = [text.encode()[a:b].decode() for a, b in zip(starts, ends)]
        assert [t for f in found for t in tokens(f)] == expected
        assert len(set(zip(expected, hashes.tolist()))) == len(set(expected)) == len(set(hashes.tolist()))


def test_repeated_lines(documents, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({i: i + 32 for i in range(65, 91)})

    holders = defaultdict(set)
    for doc, text, *_ in rows:
        if doc is not None:
            for line in (text or "").split("\n"):
                if len(key(line)) >= 20:
                    holders[key(line)].add(doc)
    expected = []
    for doc, text, *_ in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if doc is None or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        expected.append((doc, "\n".join(kept), len(split), len(split) - len(kept)))
    result = lines.drop_repeated_lines(documents)
    assert result.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in result.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[3] for r in expected) > 20


def test_near_duplicate_groups(documents, rows):
    sets = []
    for doc, text, *_ in rows:
        t = tokens(text)
        sets.append((doc, frozenset(tuple(t[i : i + 4]) for i in range(max(1, len(t) - 3))) if t else frozenset()))
    root = {i: i for i in range(len(sets))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (a, x) in enumerate(sets):
        for j, (b, y) in enumerate(sets[:i]):
            if x and y and a is not None and b is not None and 100 * len(x & y) >= 80 * len(x | y):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (doc, _) in enumerate(sets):
        least[find(i)].append(doc)
    expected = [(doc, len(s), None if doc is None else min(least[find(i)]), doc is None or doc == min(least[find(i)])) for i, (doc, s) in enumerate(sets)]
    found = [tuple(r) for r in neardup.near_duplicates(documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(not r[3] for r in expected) > 5


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for size in (4, 40, 3000):
        errors = []
        for _ in range(60):
            both = rng.integers(0, 1 << 63, 2 * size, np.uint64)
            a, b = both[: size * 3 // 2], both[size // 2 :]
            errors.append((neardup.super_min_hash(a) == neardup.super_min_hash(b)).mean() - 0.5)
        assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.09


def test_connected_groups(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [tuple(rng.sample(range(200, 260), 2)) for _ in range(40)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in neardup.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: r for x, r in root.items() if x != r}


def test_benchmark_overlap(spark, documents, rows):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))

    texts = [r[1] for r in rows if r[1]]
    items = [(i, " ".join(texts[i * 3].split()[2:20])) for i in range(12)] + [(50, "a b c"), (51, None), (52, "--"), (50, "word"), (None, "x1 gamma")]
    expected = []
    for doc, text, *_ in rows:
        own, hit, found = terms(text), set(), set()
        for item, phrase in items:
            t = terms(phrase)
            width = min(13, len(t))
            windows = {tuple(t[i : i + width]) for i in range(len(t) - width + 1)} if t else set()
            for i in range(len(own) - width + 1 if t else 0):
                if tuple(own[i : i + width]) in windows:
                    hit.update(range(i, i + width))
                    found.add(item)
        expected.append((doc, len(own), len(hit), sorted(found - {None})))
    index = contamination.store_index(documents)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 300):
        result = contamination.contaminated(index, benchmark, query_bytes=size).collect()
        found = [(r.id, r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in result]
        assert sorted(found, key=str) == sorted(expected, key=str)
    near = {r.id for r in contamination.proximity(index, "gamma delta", 3).collect()}
    plain = set()
    for doc, text, *_ in rows:
        t = terms(text)
        if any({"gamma", "delta"} <= set(t[max(0, i - 3) : i + 4]) for i, w in enumerate(t) if w in ("gamma", "delta")):
            plain.add(doc)
    assert near == plain


def test_quality_measures(documents, rows):
    expected = []
    for doc, text, *_ in rows:
        t = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        at = defaultdict(list)
        for i in range(len(t) - 7):
            at[tuple(t[i : i + 8])].append(i)
        repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
        split = [x for x in (text or "").split("\n") if tokens(x)]
        expected.append((doc, len(t), sum(map(len, t)), len(re.findall(r"[#*$%&|<>]", text or "")), len(split) - len(set(split)), len(repeated),
                         len(t) < 20 or 100 * len(repeated) > 30 * len(t)))
    found = quality.judge(documents, quality.ALL_CONTENT).collect()
    assert sorted((tuple(r)[:7] for r in found), key=str) == sorted(expected, key=str)
    assert all(r.kept == (not r.base_failed) for r in found)


def test_words_in_capitals_repeat_only_capitals():
    text = " ".join(f"word{i}" for i in range(20))
    assert quality.measures(f"{text} {text.upper()}".encode())["n_repeat_words"] == 0
    assert quality.measures(f"{text} {text}".encode())["n_repeat_words"] == 40


def test_line_field_learns_and_decodes():
    rng = np.random.default_rng(2)
    sequences = []
    for _ in range(80):
        labels = np.repeat(rng.integers(0, 2, 4), rng.integers(1, 6, 4))
        features = (rng.random((len(labels), len(quality.FEATURES))) < 0.3).astype(float)
        features[:, 0] = 1
        features[:, 5] = np.where(rng.random(len(labels)) < 0.9, 1 - labels, labels)
        sequences.append((features, labels))
    field = quality.fit_field(sequences)
    right = np.concatenate([field.decode(x) == y for x, y in sequences])
    assert right.mean() > 0.88
    x = sequences[0][0][:6]
    best = max(np.ndindex(*[2] * len(x)), key=lambda y: sum(x[i] @ field.states[:, k] for i, k in enumerate(y)) + sum(field.moves[a, b] for a, b in zip(y, y[1:])))
    assert field.decode(x).astype(int).tolist() == list(best)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert lines.drop_repeated_lines(empty).count() == 0
    assert neardup.near_duplicates(empty).count() == 0
    assert quality.judge(empty, quality.ALL_CONTENT).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contaminated(contamination.store_index(empty), items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination.contaminated(contamination.store_index(one), items).first().n_words == 2
    assert quality.train(one, spark.createDataFrame([], "doc_id long, quality int")) is quality.ALL_CONTENT



def test_large_group_of_near_copies(spark):
    """Copies of one text with a few changed words each: many links exist between copies only."""
    rng = random.Random(9)
    base = [f"b{i}" for i in range(90)]
    texts = [" ".join(base)] * 3
    for _ in range(150):
        start = list(base) if rng.random() < 0.6 else rng.choice(texts).split()
        for _ in range(rng.randint(1, 7)):
            start[rng.randrange(len(start))] = f"c{rng.randrange(400)}"
        if rng.random() < 0.3:
            start = start[: rng.randint(60, 90)]
        texts.append(" ".join(start))
    sets = [frozenset(zip(t, t[1:], t[2:], t[3:])) for t in (x.split() for x in texts)]
    least = list(range(len(texts)))
    linked_to_base = sum(100 * len(s & sets[0]) >= 80 * len(s | sets[0]) for s in sets)
    for _ in range(8):
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if least[i] != least[j] and 100 * len(x & y) >= 80 * len(x | y):
                    least = [min(least[i], least[j]) if k in (least[i], least[j]) else k for k in least]
    assert linked_to_base < least.count(0)
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(found)] == least
