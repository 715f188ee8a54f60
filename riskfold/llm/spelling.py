"""Spelling variants: words of a corpus that one inserted, deleted or replaced letter turns into a more frequent word.

Two words of nearly equal length that differ by one edit share the first or the second half of the
shorter one. Words are therefore dealt by halves; within a half, padded matrices of code points are
compared block by block. Where common prefix and common suffix together reach the longer length
minus one, the words are one edit apart. Blocks are bounded: a half that very many words share is cut
into blocks, and every pair of its blocks is compared in a task of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import pieces
from riskfold.session import ensure_checkpoint_dir

#: Runs of letters, up to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Code points that one side of a comparison holds at most, unless a single word is longer.
BLOCK_LETTERS = 1 << 15
#: Different words that a task counts before it passes them on.
COUNTED = 200_000

_LOWER = {i: i + 32 for i in range(0x41, 0x5B)}


def count_words(documents: DataFrame, *, text_column: str = "text", pattern: str = LETTERS) -> DataFrame:
    """How often each ``word`` (a match of ``pattern``, A-Z in lower case) occurs in all texts. NULL texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = re.compile(pattern), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in pieces(batch):
                for text in part.column(1).to_pylist():
                    seen.update(words.findall(text.translate(_LOWER)))
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    texts = documents.select(F.lit(0), documents[text_column].alias("text")).where(F.col("text").isNotNull())
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of ``a`` with every row of ``b`` (matrices of code points)."""
    length = np.zeros((len(a), len(b)), np.min_scalar_type(2 * a.shape[1]))
    same = np.ones((len(a), len(b)), bool)
    for left, right in zip(a.T, b.T):
        same &= left[:, None] == right
        if not same.any():
            break
        length += same
    return length


def _letters(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def near(a: list[str], b: list[str], half: int | None = None) -> np.ndarray:
    """Which words of ``a`` and ``b`` are exactly one edit apart. All of ``a`` have one length, and so have all of ``b``.

    With ``half``, pairs that also share that many first letters are left out.
    """
    if not a or not b or abs(len(a[0]) - len(b[0])) > 1:
        return np.zeros((len(a), len(b)), bool)
    width = max(len(a[0]), len(b[0]))
    prefix = common(_letters(a, width), _letters(b, width))
    suffix = common(_letters([w[::-1] for w in a], width), _letters([w[::-1] for w in b], width))
    found = (prefix + suffix >= width - 1) & (prefix < width)
    return found if half is None else found & (prefix < half)


def _best(own: list[tuple], others: list[tuple], found: np.ndarray) -> Iterator[tuple]:
    """For each word that is near others: the word, how many, and the first of them; words are sorted by falling count."""
    for i, first, n in zip(np.flatnonzero(found.any(1)).tolist(), found.argmax(1)[found.any(1)].tolist(), found.sum(1)[found.any(1)].tolist()):
        yield own[i][0], n, others[first][1], others[first][0]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (kind, half, length, low, high, block, word, n), sorted by the first five, then by falling n and by word."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    found: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                          ["word", "n_near", "form_n", "form"])

    for (kind, _, length, low, high), group in groupby(rows, key=lambda r: r[:5]):
        sides: dict[tuple, list] = {(block, size): [] for block in (low, high) for size in (length, length + 1)}
        for *_, block, word, n in group:
            sides[block, len(word)].append((word, n))
        half = length // 2 if kind == "end" else None
        if low == high:
            pairs = [((low, length), (low, length)), ((low, length), (low, length + 1))]
        else:
            pairs = [((low, length), (high, length)), ((low, length), (high, length + 1)), ((low, length + 1), (high, length))]
        for one, other in pairs:
            a, b = sides[one], sides[other]
            if a and b:
                hits = near([w for w, _ in a], [w for w, _ in b], half)
                found.extend(_best(a, b, hits))
                if one != other:
                    found.extend(_best(b, a, hits.T))
        if len(found) > 10_000:
            yield flush()
            found.clear()
    yield flush()


def nearest_words(words: DataFrame) -> DataFrame:
    """For every ``word`` (with its count ``n``) that has near words: ``n_near``, and the most frequent one as ``form`` with ``form_n``.

    Of equally frequent near words, the first in code-point order is taken.
    """
    length = F.char_length("word")
    keys = []
    for longer in (0, 1):  # as the shorter word of a pair, or as the one with a letter more
        short = length - longer
        keys += [F.struct(F.lit("start").alias("kind"), F.expr(f"left(word, (char_length(word) - {longer}) div 2)").alias("half"), short.alias("length")),
                 F.struct(F.lit("end").alias("kind"), F.expr(f"right(word, (char_length(word) - {longer}) - (char_length(word) - {longer}) div 2)").alias("half"), short.alias("length"))]
    dealt = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("key.*", "word", "n").where("length > 0")
    key = ["kind", "half", "length"]
    sizes = dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") * (F.col("length") + 1) / BLOCK_LETTERS)
    cut = (dealt.join(sizes, key).withColumn("blocks", F.least(blocks, F.col("size")).cast("int"))
           .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")))
    pairs = (cut.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n"))
    group = [*key, "low", "high"]
    found = (pairs.repartition(*group).sortWithinPartitions(*group, F.desc("n"), "word")
             .mapInArrow(_compare, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n")))


def follow(forms: DataFrame) -> DataFrame:
    """The last word that is reached from every ``word`` by its ``form``, as ``root``.

    Steps double with every pass, so a chain of a thousand forms takes ten passes. Forms must not run in circles.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(documents: DataFrame, *, text_column: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of at least ``min_letters`` letters and ``min_count`` occurrences, with the word that it is a variant of.

    ``form`` is the most frequent word one edit away, if it is at least ``ratio`` (2 or more) times as frequent, else
    NULL. ``root`` is reached by following forms to the last. ``n`` counts the word, ``n_near`` the words one edit away,
    ``form_n`` the form. NULL and empty texts have no words, repeated documents count each time, other columns are
    ignored, and without words the result is empty.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    ensure_checkpoint_dir(documents.sparkSession)
    words = (count_words(documents, text_column=text_column)
             .where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)).checkpoint())
    frequent = F.col("form_n") >= ratio * F.col("n")
    judged = (words.join(nearest_words(words), "word", "left")
              .select("word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(frequent, F.col("form_n")).alias("form_n")).checkpoint())
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
