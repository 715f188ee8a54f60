"""Hard negatives: for an anchor and each of its best positives, the best rows of other labels that score in a window below it.

Rows are found through an inverted multi-index. Each half of the vectors has its own codebook, and a
pair of codewords is a cell. For an anchor, a heap visits cells by falling bound on the scores in them:
the half scores of the two codewords plus the radii of their rows. A search stops when the next
bound is below the worst row that it would keep, so its result is exact, however the cells fall.

Rows are dealt to shards by a hash of their id, each with an index of its own, and every anchor is
searched in every shard; the best rows of all shards are the result. A first search finds the
positives, whose scores then set the windows of the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import ensure_checkpoint_dir

#: Rows of a shard, on average. Raise it with the executors' memory: fewer shards mean fewer searches.
SHARD_ROWS = 1 << 14
#: Rows that the codebooks are fitted on. Every row is indexed, whatever the sample.
SAMPLE_ROWS = 1 << 12
#: Codewords of each half.
CODEWORDS = 16
#: Rows that are scored together.
STEP = 1024


def codebook(sample: np.ndarray, size: int = CODEWORDS, steps: int = 10) -> np.ndarray:
    """Codewords of a sample by k-means, started from rows spread over it."""
    words = sample[np.linspace(0, len(sample) - 1, min(size, len(sample))).astype(int)]
    for _ in range(steps):
        nearest = nearest_codeword(sample, words)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, sample)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def nearest_codeword(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(1) - 2 * rows @ words.T, axis=1)


class MultiIndex:
    """Rows by pairs of codewords, with the radius of each codeword's rows in its half."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.cut, self.books = books[0].shape[1], books
        halves = vectors[:, : self.cut], vectors[:, self.cut :]
        codes = [nearest_codeword(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, book, code in zip(halves, books, codes):
            radius = np.full(len(book), -np.inf)  # a codeword without rows is never visited
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(1)))
            self.radii.append(radius)
        cells = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, cells))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Row numbers of the cells in falling order of their bound, each lot with the bound on its scores and all later ones."""
        bounds, codes = [], []
        for part, book, radius in zip((anchor[: self.cut], anchor[self.cut :]), self.books, self.radii):
            with np.errstate(invalid="ignore"):  # the zero vector times no radius
                bound = np.where(np.isfinite(radius), book @ part + np.sqrt(part @ part) * np.maximum(radius, 0), -np.inf)
            order = np.argsort(-bound, kind="stable")[: int(np.isfinite(radius).sum())]
            bounds.append(bound[order].tolist())
            codes.append(order.tolist())
        (first, second), width = bounds, len(self.books[1])
        slack = 1e-6 * (1 + abs(first[0]) + abs(second[0]) + abs(first[-1]) + abs(second[-1]))
        heap, rows, held, top = [(-first[0] - second[0], 0, 0)], [], 0, None
        while heap:
            bound, i, j = heappop(heap)
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            cell = codes[0][i] * width + codes[1][j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if start < end:
                top = slack - bound if top is None else top
                rows.append(np.arange(start, end))
                held += end - start
                if held >= STEP:
                    yield top, np.concatenate(rows)
                    rows, held, top = [], 0, None
        if rows:
            yield top, np.concatenate(rows)

    def search(self, anchor: np.ndarray, own: int, label: int, windows: list[tuple[float, float]], count: int, same: bool) -> list[list[tuple[int, int]]]:
        """For each window (lowest and highest score), the ``count`` best (score, id) of rows with the same or another label."""
        kept = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]
        least = [low for low, _ in windows]
        for bound, rows in self.visit(anchor):
            if bound < min(least):
                break
            scores, ids = self.vectors[rows] @ anchor, self.ids[rows]
            fits = (self.labels[rows] == label) & (ids != own) if same else self.labels[rows] != label
            for k, (_, high) in enumerate(windows):
                chosen = fits & (scores >= least[k]) & (scores <= high)
                if chosen.any():
                    best, names = np.concatenate((kept[k][0], scores[chosen])), np.concatenate((kept[k][1], ids[chosen]))
                    order = np.lexsort((names, -best))[:count]
                    kept[k] = best[order], names[order]
                    if len(order) == count:
                        least[k] = kept[k][0][-1]
        return [list(zip(scores.astype(np.int64).tolist(), ids.tolist())) for scores, ids in kept]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(shard, batch) with the rows of one shard and one part each."""
    for batch in batches:
        shards, parts = np.asarray(batch.column(0)).astype(np.int64), np.asarray(batch.column(1)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(2 * shards + parts)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield int(shards[start]), batch.slice(start, end - start)


def _matrix(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Scaled vectors, rounded down; shorter ones end in zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * np.asarray(column.flatten()).astype(float))
    return out


def mine(vectors: DataFrame, anchors: Column, *, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
         positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: float = 256.0) -> DataFrame:
    """``negatives`` of each of the ``positives`` best rows of an anchor's label, for the rows where ``anchors`` holds.

    Components become ``floor(scale * x)``, and scores are inner products of these. A negative has another label and a
    score between the two percentages of the positive's score given as ``window``. Higher scores come first, then
    smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; fewer rows where there are fewer, and none for a positive without negatives.

    Rows take no part if id, label or vector is NULL, or a component is NULL or not finite. Rows with the same id count
    as one, the one with the smallest label and vector. Shorter vectors are taken as ending in zeros. An empty table
    gives an empty result. Scores must stay below 2 ** 53.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col("vector")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = (vectors.select(vectors[id_column].cast("long").alias("id"), vectors[label_column].cast("long").alias("label"),
                             vectors[vector_column].cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
              .where("id is not null and label is not null and vector is not null").where(usable))
    rows = (chosen.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")).checkpoint()
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 2)
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().column(0).combine_chunks()
    books = None
    if count:
        fitted = _matrix(sample, width, scale)
        books = codebook(fitted[:, : width // 2]), codebook(fitted[:, width // 2 :])
    shards = -(-count // SHARD_ROWS) or 1
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    indexed = rows.select(shard.alias("shard"), F.lit(0).alias("part"), "id", "label", "vector", F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives"))
    low, high = window

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_rows(batches), key=lambda r: r[0]):
            built, index = [], None
            for _, batch in parts:
                ids, labels = np.asarray(batch.column(2)), np.asarray(batch.column(3))
                matrix = _matrix(batch.column(4), width, scale)
                if batch.column(1)[0].as_py() == 0:
                    built.append((ids, labels, matrix))
                    continue
                if index is None:
                    if not built:
                        break  # a shard without rows
                    index = MultiIndex(*map(np.concatenate, zip(*built)), books)
                    built = []
                found = []
                for own, label, anchor, known in zip(ids.tolist(), labels.tolist(), matrix, batch.column(5).to_pylist()):
                    if known is None:
                        best, = index.search(anchor, own, label, [(-np.inf, np.inf)], positives, True)
                        found += [(own, None, None, i, s) for s, i in best]
                    else:
                        scores = [p["score"] for p in known]
                        windows = [(-(-low * s // 100), high * s // 100) for s in scores]
                        for p, best in zip(known, index.search(anchor, own, label, windows, negatives, False)):
                            found += [(own, p["id"], p["score"], i, s) for s, i in best]
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    def best(asked: DataFrame, group: list[str], kept: int) -> DataFrame:
        """Search every asked row in every shard, and number the best of each group from 1."""
        dealt = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("part"), "id", "label", "vector", "positives")
        found = (indexed.unionByName(dealt).repartition(4 * shards, "shard").sortWithinPartitions("shard", "part", "id")
                 .mapInArrow(search, "anchor_id long, positive_id long, positive_score long, id long, score long"))
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)

    asked = rows.where("anchor").withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>"))
    first = best(asked, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = rows.where("anchor").join(first, "id")
    return (best(asked, ["anchor_id", "positive_id"], negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
