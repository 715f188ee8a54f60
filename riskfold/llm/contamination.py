"""Benchmark decontamination on a distributed positional inverted index.

``build_index`` stores, for blocks of documents, the sorted terms of the block and the places of
each term. A search goes through all blocks with the test phrases: each phrase starts from the
places of its rarest term in the block, shifted back to where the phrase would begin, and every
further term, the rarer ones first, strikes out the starts that it doesn't confirm.

Test phrases are broadcast in blocks of bounded size, so neither the corpus nor the benchmark has to
fit anywhere. The index can be kept and searched again for other benchmarks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskfold.llm.words import ALPHANUMERIC, covered, pieces, runs, words
from riskfold.session import shared_root

WINDOW_WORDS = 13
#: Bytes of test texts that are searched for at once.
QUERY_BYTES = 16 << 20


def build_index(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Positional postings by block of documents; store them before searching (``store_index``).

    ``ids`` and ``bounds`` give each document's places (from bounds[i] up to bounds[i+1], with one
    empty place after every document, so that no phrase runs on into the next one). ``terms`` are
    sorted 64-bit hashes, ``offsets`` where their ``places`` begin; these three are packed as
    little-endian integers of 8, 4 and 4 bytes. A NULL text is a document without words.
    """
    chosen = documents.select(documents[id_column].alias("id"), F.coalesce(documents[text_column].cast("binary"), F.lit(b"")).alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = [words(text.as_py(), ALPHANUMERIC)[2] for text in piece.column(1)]
                bounds = np.concatenate(([0], np.cumsum([len(x) + 1 for x in found])))
                hashes = np.concatenate(found)
                places = np.arange(len(hashes)) + np.repeat(np.arange(len(found)), [len(x) for x in found])
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
                packed = [hashes[first].tobytes(), np.append(first, len(hashes)).astype("<u4").tobytes(), places[order].astype("<u4").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([piece.column(0).to_pylist()], pa.list_(piece.schema.field(0).type)), pa.array([bounds], pa.list_(pa.int64())),
                                                  *(pa.array([x], pa.binary()) for x in packed)], ["block", "ids", "bounds", "terms", "offsets", "places"])

    return chosen.mapInArrow(index, f"block string, ids array<{id_type}>, bounds array<long>, terms binary, offsets binary, places binary")


class Block:
    """One block of the index."""

    def __init__(self, bounds: list[int], terms: bytes, offsets: bytes, places: bytes):
        self.length = bounds[-1]
        self.terms, self.offsets, self.places = (np.frombuffer(x, t) for x, t in ((terms, "<u8"), (offsets, "<u4"), (places, "<u4")))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each term in the block and its number of places; 0 places if it isn't there."""
        if not len(self.terms):
            return np.zeros(len(terms), int), np.zeros(len(terms), int)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        counts = (self.offsets[at + 1] - self.offsets[at]).astype(int)
        return at, np.where(self.terms[at] == terms, counts, 0)

    def phrases(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of every exact occurrence; ``phrases``: a row of term hashes for each."""
        distinct, which = np.unique(phrases, return_inverse=True)
        which = which.reshape(phrases.shape)
        at, counts = self.find(distinct)
        sizes = counts[which]
        alive = np.flatnonzero((sizes > 0).all(axis=1))
        if not len(alive):
            return alive, alive
        order = np.argsort(sizes[alive], axis=1, kind="stable")  # each phrase's terms, the rarest first
        # The places of the terms asked for, by place: looking a place up here tells if a list holds it.
        there = np.flatnonzero(counts)
        lengths = counts[there]
        listed = np.repeat(self.offsets[at[there]].astype(int) - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        term_at = np.full(self.length + phrases.shape[1], -1, np.int32)
        term_at[self.places[listed]] = np.repeat(there, lengths)
        rarest = which[alive, order[:, 0]]
        lengths = counts[rarest]
        listed = np.repeat(self.offsets[at[rarest]].astype(int) - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        rows = np.repeat(np.arange(len(alive)), lengths)
        starts = self.places[listed].astype(int) - np.repeat(order[:, 0], lengths)
        rows, starts = rows[starts >= 0], starts[starts >= 0]
        for step in range(1, phrases.shape[1]):
            shift = order[rows, step]
            right = term_at[starts + shift] == which[alive[rows], shift]
            rows, starts = rows[right], starts[right]
        return alive[rows], starts

    def near(self, terms: np.ndarray, distance: int) -> np.ndarray:
        """Places of the rarest term that have every other term within ``distance`` words."""
        at, counts = self.find(terms)
        if not len(terms) or not counts.all():
            return np.empty(0, int)
        lists = [self.places[self.offsets[i] : self.offsets[i + 1]].astype(int) for i in at[np.argsort(counts, kind="stable")]]
        found = lists[0]
        for other in lists[1:]:
            after = np.searchsorted(other, found - distance)
            found = found[(after < len(other)) & (other[np.minimum(after, len(other) - 1)] <= found + distance)]
        return found


def _windows(texts: list[str | None], width: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By phrase length: rows of term hashes, and the text each comes from."""
    found: dict[int, tuple[list, list]] = {}
    for i, text in enumerate(texts):
        hashes = words((text or "").encode(), ALPHANUMERIC)[2]
        if len(hashes):
            rows, owners = found.setdefault(size := min(width, len(hashes)), ([], []))
            rows.append(np.lib.stride_tricks.sliding_window_view(hashes, size))
            owners.append(np.full(len(hashes) - size + 1, i))
    return {size: (np.concatenate(rows), np.concatenate(owners)) for size, (rows, owners) in found.items()}


def _search(index: DataFrame, prepared: object, match, items_type: str) -> DataFrame:
    """Each document of the index with the runs of places that ``match`` hits and the items they belong to."""
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    shared = index.sparkSession.sparkContext.broadcast(prepared)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = np.array(row["bounds"])
                starts, ends, items = match(Block(row["bounds"], row["terms"], row["offsets"], row["places"]), shared.value)
                documents = np.searchsorted(bounds, starts, side="right") - 1
                order = np.argsort(documents, kind="stable")
                cuts = np.searchsorted(documents[order], np.arange(len(bounds)))
                hits, owners = [], []
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = order[a:b]
                    if not len(own):
                        hits.append([])
                        owners.append([])
                        continue
                    first, last = runs(covered(starts[own] - bounds[i], ends[own] - bounds[i], bounds[i + 1] - bounds[i]))
                    hits.append([{"start": s, "end": e} for s, e in zip(first.tolist(), last.tolist())])
                    owners.append(sorted({items[k] for k in own.tolist()} - {None}))
                columns = {"block": [row["block"]] * len(hits), "number": range(len(hits)), "id": row["ids"], "n_words": np.diff(bounds) - 1, "hits": hits, "items": owners}
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns.values(), types)], list(columns))

    schema = StructType.fromDDL(f"block string, number int, id {id_type}, n_words long, hits array<struct<start: long, end: long>>, items array<{items_type}>")
    types = [to_arrow_type(f.dataType) for f in schema]
    return index.mapInArrow(search, schema)


def _match_windows(block: Block, prepared: tuple) -> tuple:
    ids, windows = prepared
    starts, ends, items = [np.empty(0, int)], [np.empty(0, int)], []
    for size, (rows, owners) in windows.items():
        phrase, start = block.phrases(rows)
        starts.append(start)
        ends.append(start + size)
        items += [ids[i] for i in owners[phrase].tolist()]
    return np.concatenate(starts), np.concatenate(ends), items


def contaminated(index: DataFrame, benchmark: DataFrame, *, item_column: str = "item_id", text_column: str = "text",
                 width: int = WINDOW_WORDS, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Every document of the index with what it shares with the benchmark.

    A phrase is ``width`` consecutive words of an item, or the whole item if it has fewer (but any).
    Returns ``id``, ``n_words``, ``hits`` (runs of words inside any occurrence, as start and end) and
    ``items`` (the items whose phrases occur). Items without an id still hit words but are not listed;
    NULL and empty items match nothing. Repeated documents get a row each.
    """
    size = benchmark.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = 1 + size // query_bytes
    items_type = benchmark.schema[item_column].dataType.simpleString()
    found = None
    for number in range(blocks):
        part = benchmark.select(item_column, text_column).where(F.pmod(F.xxhash64(item_column, text_column), F.lit(blocks)) == number).collect()
        prepared = ([row[0] for row in part], _windows([row[1] for row in part], width))
        result = _search(index, prepared, _match_windows, items_type)
        found = result if found is None else found.unionByName(result)
    if blocks == 1:
        return found.drop("block", "number")
    # Runs that different blocks of items hit are put together per document: sorted, then merged where they touch.
    ordered = F.array_sort(F.flatten(F.collect_list("hits")))
    merged = F.aggregate(ordered, F.array().cast("array<struct<start: long, end: long>>"), lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(x))))
    return found.groupBy("block", "number", "id", "n_words").agg(merged.alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("block", "number")


def words_hit(runs_column: str) -> Column:
    """Number of words in the runs that ``contaminated`` returns."""
    return F.aggregate(runs_column, F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])


def store_index(documents: DataFrame, path: str | None = None, **columns: str) -> DataFrame:
    """Write the index to ``path``, or to a new folder in the session's shared one, and read it back."""
    path = path or f"{shared_root(documents.sparkSession)}/term-index-{uuid.uuid4().hex}"
    build_index(documents, **columns).write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.parquet(path)


def proximity(index: DataFrame, terms: str, distance: int) -> DataFrame:
    """Documents in which all words of ``terms`` stand within ``distance`` words of the rarest of them."""
    def match(block: Block, asked: np.ndarray) -> tuple:
        places = block.near(asked, distance)
        return places, places + 1, [None] * len(places)

    return _search(index, np.unique(words(terms.encode(), ALPHANUMERIC)[2]), match, "string").where(F.size("hits") > 0).drop("block", "number", "items")
