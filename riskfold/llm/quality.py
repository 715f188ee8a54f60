"""Quality rules: repetition and length rules, then a line-labelling model for boilerplate.

Each line of a text is described by a few yes/no features. A linear-chain conditional random field
labels the sequence of lines as content or boilerplate (Viterbi decoding), and a text stays if at
least half of its word characters lie in content lines.

The field is trained on a bounded sample of documents with a quality label. Lines of a low-quality
document count as boilerplate, and so does a line that several sampled documents share.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import NON_BLANK, NON_BLANK_EXACT, byte_class, covered, map_texts, shingles, words

#: Labelled documents used for training, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 3000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

_SYMBOLS = b"#*$%&|<>"
_SYMBOL = byte_class(_SYMBOLS)
#: Bytes that begin a character of a word.
_WORD_START = NON_BLANK.inside & byte_class(bytes(range(0x80, 0xC0)), invert=True)
_DIGITS, _UPPER, _LOWER = b"0123456789", bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B))

FEATURES = ("bias", "one to three words", "four to nine words", "long line", "no sentence end", "some symbols",
            "many symbols", "many digits", "mostly capitals", "repeated words", "seen before", "table row",
            "legal or navigation words", "long words")
_NOTICES = (b"rights reserved", b"cookie", b"licensed under", b"subscribe", b"copyright", b"click here", b"log in",
            b"privacy policy", b"terms of")


def measures(text: bytes) -> dict[str, int]:
    """Counts behind the rules: words, their characters, symbols, repeated lines and repeated words."""
    data = np.frombuffer(text, np.uint8)
    _, _, hashes = words(text, NON_BLANK_EXACT)
    windows = shingles(hashes, WINDOW_WORDS) if len(hashes) >= WINDOW_WORDS else hashes[:0]
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = 0
    if len(twice):
        at = np.flatnonzero(np.isin(windows, twice))
        repeated = int(covered(at, at + WINDOW_WORDS, len(hashes)).sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {"n_words": len(hashes), "word_chars": int((_WORD_START[data]).sum()),
            "n_symbols": int(_SYMBOL[data].sum()), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated}


def line_features(lines: list[bytes]) -> np.ndarray:
    """A 0/1 matrix with a row for each line and a column for each of ``FEATURES``."""
    seen: set[bytes] = set()
    rows = np.zeros((len(lines), len(FEATURES)))
    for row, line in zip(rows, lines):
        size, tokens = len(line), line.split()
        symbols = size - len(line.translate(None, _SYMBOLS))
        digits = size - len(line.translate(None, _DIGITS))
        capitals = size - len(line.translate(None, _UPPER))
        small = size - len(line.translate(None, _LOWER))
        folded = line.lower()
        row[:] = (1, 1 <= len(tokens) <= 3, 4 <= len(tokens) <= 9, len(tokens) >= 40,
                  line.rstrip()[-1:] not in (b".", b"!", b"?", b":", b'"'), symbols > 0.02 * size, symbols > 0.1 * size,
                  digits > 0.2 * size, capitals > small, len(set(tokens)) < 0.5 * len(tokens), line in seen,
                  line.count(b"|") >= 2, any(n in folded for n in _NOTICES), size > 15 * max(1, len(tokens)))
        seen.add(line)
    return rows


@dataclass(frozen=True)
class LineField:
    """Weights of a two-label chain: label 0 is boilerplate, 1 content."""

    states: np.ndarray  # features x 2
    moves: np.ndarray  # from x to

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely label sequence. A tie goes to content."""
        scores = (features @ self.states).tolist()
        (bb, bc), (cb, cc) = self.moves.tolist()
        bad, good = scores[0]
        back = []
        for b, g in scores[1:]:
            back.append((good + cb >= bad + bb, good + cc >= bad + bc))
            bad, good = max(bad + bb, good + cb) + b, max(bad + bc, good + cc) + g
        label = good >= bad
        labels = [label]
        for choice in reversed(back):
            label = choice[label]
            labels.append(label)
        return np.array(labels[::-1], bool)


#: Used where there is nothing to learn from: every line is content.
ALL_CONTENT = LineField(np.array([[0.0, 1.0]] + [[0.0, 0.0]] * (len(FEATURES) - 1)), np.zeros((2, 2)))


def fit_field(sequences: list[tuple[np.ndarray, np.ndarray]], *, steps: int = 150, rate: float = 0.5,
              penalty: float = 1e-3, longest: int = 64) -> LineField:
    """Maximum likelihood by forward-backward over (features, labels) sequences.

    Longer sequences are split into parts of ``longest`` lines for training.
    """
    parts = [(x[i : i + longest], y[i : i + longest]) for x, y in sequences for i in range(0, len(x), longest)]
    labels = np.concatenate([y for _, y in parts]) if parts else np.empty(0)
    if not len(labels) or labels.min() == labels.max():
        return ALL_CONTENT
    count, length = len(parts), max(len(x) for x, _ in parts)
    features, truth, real = np.zeros((count, length, len(FEATURES))), np.zeros((count, length), int), np.zeros((count, length), bool)
    for i, (x, y) in enumerate(parts):
        features[i, : len(x)], truth[i, : len(x)], real[i, : len(x)] = x, y, True
    pairs = real[:, 1:]
    gold_states = np.stack([features[real & (truth == k)].sum(0) for k in (0, 1)], 1)
    gold_moves = np.array([[(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    states, moves = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    squares = [np.full(states.shape, 1e-8), np.full(moves.shape, 1e-8)]
    total = real.sum()
    for _ in range(steps):
        local = np.where(real[..., None], features @ states, 0.0)
        ahead, behind = np.zeros((count, length, 2)), np.zeros((count, length, 2))
        ahead[:, 0] = local[:, 0]
        for t in range(1, length):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + local[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (local[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0.0)
        norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
        share = np.exp(ahead + behind - norm[:, None, None]) * real[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + moves + (local + behind)[:, 1:, None, :] - norm[:, None, None, None])
        slopes = [(gold_states - np.einsum("ntf,ntk->fk", features, share)) / total - penalty * states,
                  (gold_moves - (joint * pairs[..., None, None]).sum((0, 1))) / total - penalty * moves]
        for weights, slope, square in zip((states, moves), slopes, squares):
            square += slope**2
            weights += rate * slope / np.sqrt(square)
    return LineField(states, moves)


def train(documents: DataFrame, labels: DataFrame, *, limit: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on at most ``limit`` labelled documents (``labels``: doc_id, quality 0 or 1).

    Only the sampled texts reach Spark's driver; texts over a megabyte are left out of the training
    sample. Without labels of both kinds, every line is content.
    """
    chosen = (labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (documents.select("doc_id", "text").where("octet_length(text) <= 1000000")
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "quality").agg(F.min("text").alias("text")).collect())
    split = [(row.quality, [x for x in row.text.encode().split(b"\n") if x.strip()]) for row in sorted(rows, key=lambda r: r.doc_id)]
    shared = Counter(line for _, lines in split for line in set(lines))
    return fit_field([(line_features(lines), np.array([quality and shared[x] < 3 for x in lines], int))
                      for quality, lines in split if lines])


def verdict(text: bytes, field: LineField, min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED_PERCENT,
            min_content: float = 0.5) -> tuple:
    """The values of ``measures``, then base_failed, content_share and kept."""
    m = measures(text)
    failed = m["n_words"] < min_words or 100 * m["n_repeat_words"] > max_repeated * m["n_words"]
    lines = [line for line in text.split(b"\n") if line.strip()]
    share = 0.0
    if lines:
        sizes = np.array([len(line) for line in lines], float)
        share = float(sizes[field.decode(line_features(lines))].sum() / sizes.sum())
    return (*m.values(), failed, share, not failed and share >= min_content)


def judge(documents: DataFrame, field: LineField, *, id_column: str = "doc_id", text_column: str = "text", **limits: float) -> DataFrame:
    """Measures and verdict for every row; ``limits`` are those of ``verdict``.

    Returns the id, the counts of ``measures``, ``base_failed`` (too few words, or too many words in
    repeated eight-word windows), ``content_share`` and ``kept``. A NULL text is an empty one: no
    words, not kept. Repeated rows are judged each on its own.
    """
    return map_texts(documents, lambda text: verdict(text, field, **limits),
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, content_share double, kept boolean",
                     id_column=id_column, text_column=text_column)


def drop_low_quality(documents: DataFrame, field: LineField, *, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``judge`` would keep, unchanged."""

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: verdict(text or b"", field)[-1]).astype(bool)

    return documents.where(kept(F.coalesce(documents[text_column].cast("binary"), F.lit(b""))))
