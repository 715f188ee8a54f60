"""Removal of passages that an earlier document holds already, on suffix arrays of shards.

A byte goes if a string of ``length`` bytes covers it that also starts in a document with a smaller id.

1. Documents are packed into shards of about a megabyte. Every start of a string is known by the
   smallest hash of the short strings inside; neighbours with the same smallest hash form a run.
   Equal strings have equal hashes, wherever they are.
2. The shards' sorted hashes are merged by binary search, which leaves those that several documents hold.
3. The text of the runs that are left is dealt out by hash. Equal runs of one shard are settled there,
   so a passage in very many documents is sent once a shard. Each receiver settles equal runs of different
   shards as well. Where different runs of several documents share a hash, it sorts all their suffixes by
   refining ranks (Larsson and Sadakane: twice the length in every round) until suffixes with a common
   prefix of ``length`` bytes share a rank; the rank's smallest document keeps the string.
4. The starts of strings to remove go back to their shards, where the covered bytes are cut out.

The ranks give the common prefixes as well, so there is no scan of neighbours as in Kasai's algorithm,
which goes byte by byte.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import mix, pieces, runs
from riskfold.session import shared_root

LENGTH, INNER = 50, 20
#: Bytes of text in a shard; working on one takes about a hundred times as much memory.
SHARD_BYTES = 1 << 20
#: Starts of strings that are hashed at once.
BLOCK = 1 << 14
_BASE = 0x9E3779B97F4A7C15
_letters = np.random.default_rng(31).integers(1, 1 << 63, 256, np.uint64)


def smallest_hashes(data: np.ndarray, length: int = LENGTH, inner: int = INNER) -> np.ndarray:
    """For each start of a string of ``length`` bytes the smallest hash of its substrings of ``inner`` bytes."""
    found = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for at in range(0, len(found), BLOCK):  # the steps between stay in the processor's cache
        found[at : at + BLOCK] = _smallest_hashes(data[at : at + BLOCK + length - 1], length, inner)
    return found


def _smallest_hashes(data: np.ndarray, length: int, inner: int) -> np.ndarray:
    # Hash of a power-of-two length by doubling, then two overlapping ones for the full length.
    hashes, size = _letters[data], 1
    while 2 * size <= inner:
        hashes = mix(hashes[:-size] * np.uint64(_BASE) + hashes[size:])
        size *= 2
    if size < inner:
        hashes = mix(hashes[: size - inner] * np.uint64(_BASE) + hashes[inner - size :])
    window, size = length - inner + 1, 1
    while 2 * size <= window:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    return np.minimum(hashes[: size - window], hashes[window - size :]) if size < window else hashes


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, end (of starts) and hash of the runs, and the document of each; no string crosses documents."""
    hashes = smallest_hashes(data, length)
    if not len(hashes):
        return np.empty(0, int), np.empty(0, int), hashes, np.empty(0, int)
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    first = np.union1d(first, bounds[:-1][bounds[:-1] < len(hashes)])
    last = np.append(first[1:], len(hashes))
    documents = np.searchsorted(bounds, first, side="right") - 1
    last = np.minimum(last, bounds[documents + 1] - length + 1)
    whole = last > first
    return first[whole], last[whole], hashes[first[whole]], documents[whole]


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1]))) if len(values) else order
    return ranks


def prefix_ranks(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Equal numbers for suffixes with equal first ``length`` bytes, in their sorted order; only for starts with that many bytes."""
    size = min(8, length)
    firsts = np.zeros(max(len(data) - size + 1, 0), np.uint64)  # the first bytes as one number
    for i in range(size):
        firsts = (firsts << np.uint64(8)) | data[i : i + len(firsts)]
    ranks = _dense_ranks(firsts)
    while size < length:
        step = min(size, length - size)
        ranks = _dense_ranks(ranks[: max(len(ranks) - step, 0)] * (int(ranks.max(initial=0)) + 1) + ranks[step:])
        size += step
    return ranks


def undecided(texts: list[bytes], hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which runs are copies of a smaller document's run, and which of the others need their suffixes compared.

    Equal strings lie in runs of one hash, so a hash whose other runs are all of one document needs no comparison.
    """
    least: dict[bytes, int] = {}
    for text, document in zip(texts, documents.tolist()):
        least[text] = min(document, least.get(text, document))
    copies = documents > np.array([least[text] for text in texts], np.int64)
    left = np.flatnonzero(~copies)
    left = left[np.argsort(hashes[left], kind="stable")]
    first = np.flatnonzero(np.concatenate(([True], hashes[left][1:] != hashes[left][:-1])))
    several = np.minimum.reduceat(documents[left], first) != np.maximum.reduceat(documents[left], first)
    return copies, left[np.repeat(several, np.diff(np.append(first, len(left))))]


def repeated_starts(texts: list[bytes], documents: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each text the starts of strings that a text of a smaller document also holds."""
    sizes = np.array([len(t) for t in texts])
    ranks = prefix_ranks(np.frombuffer(b"".join(texts), np.uint8), length)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes - length + 1)
    places = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    own = ranks[begins[owner] + places]
    least = np.full(own.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, own, documents[owner])
    gone = documents[owner] > least[own]
    places, cuts = places[gone], np.searchsorted(owner[gone], np.arange(len(texts) + 1))
    return [places[a:b] for a, b in zip(cuts, cuts[1:])]


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper half of each hash. It is enough to find candidates, as their texts are compared later."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows one by one, so that only one shard is open at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def remove_repeated(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, buckets: int | None = None) -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (remaining bytes) and ``kept_sha256`` of every row.

    Ids are numbers. NULL and short texts lose nothing. Rows of one id are one document: they take
    nothing from each other. Rows without an id come before all others, so they lose nothing and others
    lose what these hold. ``buckets`` is the number of parts that hashes are dealt to, four times the shuffle
    partitions by default.
    """
    spark = documents.sparkSession
    folder = f"{shared_root(spark)}/shards-{uuid.uuid4().hex}"
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = documents.select(documents[id_column].cast("long").alias("id"), F.coalesce(documents[text_column].cast("binary"), F.lit(b"")).alias("text"))
    before_all = np.iinfo(np.int64).min

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, SHARD_BYTES):
                texts = part.column(1).to_pylist()
                bounds = np.cumsum([0, *map(len, texts)])
                yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([bounds], pa.list_(pa.int64())),
                                                  pa.array([zstandard.compress(b"".join(texts), 3)], pa.binary())], ["shard", "ids", "bounds", "text"])

    chosen.mapInArrow(shard, "shard string, ids array<long>, bounds array<long>, text binary").write.option("compression", "none").parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")

    def opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(zstandard.decompress(row["text"]), np.uint8), np.array(row["bounds"]), np.array([before_all if i is None else i for i in row["ids"]])

    def bucket_of(hashes: np.ndarray) -> np.ndarray:
        return (mix(hashes) % np.uint64(buckets)).astype(int)

    def rows(columns: dict, kinds: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns.values(), kinds)], list(columns))

    def hashes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per bucket the shard's sorted hashes, each with a document, or with two if several hold it."""
        for batch in batches:
            for row in _rows(batch):
                data, bounds, ids = opened(row)
                _, _, hashes, owners = _runs(data, bounds, length)
                order = np.argsort(hashes)
                hashes, owners = hashes[order], ids[owners[order]]
                first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
                several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first) if len(first) else first.astype(bool)
                distinct, own = hashes[first], bucket_of(hashes[first])
                for bucket in np.unique(own):
                    chosen_ones = own == bucket
                    yield rows({"bucket": [bucket], "shard": [row["shard"]], "hashes": [_short(distinct[chosen_ones]).tobytes()], "several": [np.packbits(several[chosen_ones]).tobytes()]},
                               [pa.int32(), pa.string(), pa.binary(), pa.binary()])

    def merge(table: pa.Table) -> pa.Table:
        """Hashes that several shards or several documents of one shard hold, for each shard that holds them."""
        lists = [np.frombuffer(x.as_py(), np.uint32) for x in table["hashes"]]
        merged = np.sort(np.concatenate(lists))
        wanted = [merged[1:][merged[1:] == merged[:-1]]]
        wanted += [own[np.unpackbits(np.frombuffer(flags.as_py(), np.uint8), count=len(own)).astype(bool)] for own, flags in zip(lists, table["several"])]
        wanted = np.unique(np.concatenate(wanted))
        found = []
        for own in lists:
            at = np.searchsorted(own, wanted)
            found.append(wanted[own[np.minimum(at, len(own) - 1)] == wanted].tobytes())
        return pa.table({"shard": table["shard"], "hashes": pa.array(found, pa.binary())})

    shared = (shards.mapInArrow(hashes_of, "bucket int, shard string, hashes binary, several binary")
              .groupBy("bucket").applyInArrow(merge, "shard string, hashes binary").groupBy("shard").agg(F.collect_list("hashes").alias("hashes")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs with shared hashes: settled ones as starts (no ids), the others as texts for their bucket."""
        for batch in batches:
            for row in _rows(batch):
                data, bounds, ids = opened(row)
                first, last, hashes, owners = _runs(data, bounds, length)
                wanted, short = np.sort(np.frombuffer(b"".join(row["hashes"]), np.uint32)), _short(hashes)
                if not len(wanted) or not len(hashes):
                    continue
                held = wanted[np.minimum(np.searchsorted(wanted, short), len(wanted) - 1)] == short
                first, last, hashes, short, owners = first[held], last[held], hashes[held], short[held], ids[owners[held]]
                whole = data.tobytes()
                texts = [whole[a : b + length - 1] for a, b in zip(first.tolist(), last.tolist())]
                least: dict[bytes, int] = {}
                for text, owner in zip(texts, owners.tolist()):
                    least[text] = min(owner, least.get(text, owner))
                open_runs = np.array([owner == least[text] for text, owner in zip(texts, owners.tolist())], bool)
                settled = np.stack([first[~open_runs], last[~open_runs]])
                yield rows({"bucket": [int(row["shard"], 16) % buckets], "shard": [row["shard"]], "starts": [_pack(settled)], "ids": [None], "sizes": [None], "text": [None]}, kinds)
                own = bucket_of(hashes)
                own[~open_runs] = -1
                order = np.lexsort((hashes, own))
                cuts = np.append(np.flatnonzero(np.diff(own[order], prepend=-2)), len(own))
                for a, b in zip(cuts, cuts[1:]):
                    chosen_ones = order[a:b]
                    if own[chosen_ones[0]] >= 0:
                        yield rows({"bucket": [own[chosen_ones[0]]], "shard": [row["shard"]], "starts": [_pack(np.stack([first[chosen_ones].astype(np.uint32), short[chosen_ones]]))], "ids": [_pack(owners[chosen_ones])],
                                    "sizes": [_pack(((last - first)[chosen_ones] + length - 1).astype(np.uint32))], "text": [zstandard.compress(b"".join(texts[i] for i in chosen_ones), 3)]}, kinds)

    kinds = [pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    parts = shards.join(shared, "shard").mapInArrow(cut, "bucket int, shard string, starts binary, ids binary, sizes binary, text binary")

    def settle(table: pa.Table) -> pa.Table:
        """Starts to remove for each shard, from the suffixes of all runs of a hash."""
        origin, starts, hashes, ids, texts = [], [], [], [], []
        found: list[list] = [[] for _ in range(table.num_rows)]
        for number, row in enumerate(table.to_pylist()):
            if row["ids"] is None:
                found[number].append(_unpack(row["starts"], np.int64).reshape(2, -1))
                continue
            places, own = _unpack(row["starts"], np.uint32).reshape(2, -1)
            sizes, text = _unpack(row["sizes"], np.uint32).astype(np.int64), zstandard.decompress(row["text"])
            ends = np.cumsum(sizes)
            texts += [text[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
            origin.append(np.full(len(sizes), number))
            starts.append(places.astype(np.int64))
            hashes.append(own)
            ids.append(_unpack(row["ids"], np.int64))
        order, groups, begin = np.empty(0, int), np.empty(0, int), 0
        if texts:
            origin, starts, hashes, ids = map(np.concatenate, (origin, starts, hashes, ids))
            copies, order = undecided(texts, hashes, ids)
            gone = np.stack([starts, starts + np.array([len(t) for t in texts]) - length + 1])[:, copies]
            cuts = np.searchsorted(origin[copies], np.arange(table.num_rows + 1))  # texts are in the order of their rows
            for own, a, b in zip(found, cuts, cuts[1:]):
                own.append(gone[:, a:b])
            groups = np.append(np.flatnonzero(np.diff(hashes[order])) + 1, len(order)) if len(order) else groups
        total = np.cumsum([len(texts[i]) for i in order])
        for end in groups.tolist():  # hashes are taken together up to about a megabyte of text
            if end < len(order) and total[end - 1] - (total[begin - 1] if begin else 0) < 1 << 20:
                continue
            own = order[begin:end]
            for i, gone in zip(own.tolist(), repeated_starts([texts[i] for i in own], ids[own], length)):
                if len(gone):
                    a, b = runs(np.bincount(gone - gone[0]) > 0)
                    found[origin[i]].append(np.stack([a, b]) + gone[0] + starts[i])
            begin = end
        packed = [_pack(np.concatenate(x, axis=1) if x else np.empty((2, 0), np.int64)) for x in found]
        return pa.table({"shard": table["shard"], "starts": pa.array(packed, pa.binary())})

    gone = parts.groupBy("bucket").applyInArrow(settle, "shard string, starts binary").groupBy("shard").agg(F.collect_list("starts").alias("starts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                data, bounds, _ = opened(row)
                first, last = np.concatenate([np.empty((2, 0), np.int64), *(_unpack(x, np.int64).reshape(2, -1) for x in row["starts"] or [])], axis=1)
                steps = np.bincount(first, minlength=len(data) + 1) - np.bincount(last + length - 1, minlength=len(data) + 1)
                removed = np.cumsum(steps[: len(data)]) > 0
                values = []
                for i, a, b in zip(row["ids"], bounds.tolist(), bounds[1:].tolist()):
                    flags = removed[a:b]
                    kept = data[a:b][~flags].tobytes()
                    values.append((i, b - a, int(flags.sum()), len(runs(flags)[0]), kept, hashlib.sha256(kept).hexdigest()))
                if values:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*values), (*[pa.int64()] * 4, pa.binary(), pa.string()))], [id_column, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return shards.join(gone, "shard", "left").mapInArrow(finish, f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
