"""Sampled SentencePiece encoding by forward filtering and backward sampling, and lossless decoding.

A text is cut into units: a unit begins at every run of spaces, and a line break is a unit of its own.
Long units, as in scripts without spaces, are cut further where no piece crosses, which changes no odds. The
pieces of the vocabulary span a lattice over each unit. Forward filtering sums the weight of all
segmentations up to every byte, backward sampling then draws one segmentation from the end. The
draws depend only on the seed, the row's key and the unit's number, so a row is always encoded
alike, wherever it runs.

The vocabulary file has ranks and no probabilities, so a piece of rank r weighs (r + 3) ** -power:
the larger ``power``, the closer the samples stay to few, frequent pieces. Bytes that no piece covers
are encoded by the byte pieces. So is a literal U+2581, which otherwise stands for a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import mix
from riskfold.llm.words import pieces as slices

MODEL = "piece_bpe_32k.model"
_MARK = "▁".encode()
#: Units of more bytes are searched for places that no piece crosses.
LONGEST = 32
_UNIT_START = re.compile(rb"(?<! ) |\n")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(8).integers(0, 1 << 63, (LONGEST, 256), np.uint64)


class Pieces:
    """The vocabulary as a byte trie, with piece weights and the bytes that every id stands for.

    ``texts`` are the bytes by id, with a space where a piece has the space mark; control pieces
    are empty.
    """

    def __init__(self, model: bytes, power: float = 2.0):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        ranks = {}
        for i in range(processor.get_piece_size()):
            text = b""
            if processor.is_byte(i):
                text = bytes([int(processor.id_to_piece(i)[3:5], 16)])
                self.byte_ids[text[0]] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                text = processor.id_to_piece(i).encode().replace(_MARK, b" ")
                if b" " not in text[1:] or not text.strip(b" "):
                    ranks[text] = i
            self.texts.append(text)
        self.lengths = np.array([len(t) for t in self.texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.texts), np.uint8)
        self.weights = (np.arange(len(self.texts)) + 3.0) ** -power
        self.weights[self.byte_ids] = (len(self.texts) + 3.0) ** -power

        used = np.unique(np.frombuffer(b"".join(ranks), np.uint8))
        self.classes = np.zeros(256, np.int32)  # 0: a byte that no piece holds
        self.classes[used] = np.arange(1, len(used) + 1)
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for text, i in ranks.items():
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = i
        self.ends = np.array(ends, np.int32)
        self.next = np.zeros((len(children), len(used) + 1), np.int32)  # 0: no such child
        for node, own in enumerate(children):
            for byte, child in own.items():
                self.next[node, self.classes[byte]] = child

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the pieces stand for, without the space that encoding put in front."""
        ids = np.asarray(ids, int)
        lengths = self.lengths[ids]
        at = np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return self.bytes[at][1:].tobytes()


def _units(data: np.ndarray, text_starts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Starts of the units of joined texts."""
    first = (data == 32) | (data == 10)
    first[1:] &= (data[1:] == 10) | (data[:-1] != 32)
    first[1:] |= data[:-1] == 10
    first[text_starts[text_starts < len(data)]] = True
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(data))
    long = lengths > LONGEST
    if long.any():
        sizes = lengths[long]
        places = np.arange(sizes.sum()) + np.repeat(starts[long] - np.cumsum(sizes) + sizes, sizes)
        ends = np.repeat(starts[long] + sizes, sizes)
        reach = places + 1
        at, node, depth = np.arange(len(places)), np.zeros(len(places), np.int32), 0
        while len(at):
            node = pieces.next[node, pieces.classes[data[places[at] + depth]]]
            at, node = at[node > 0], node[node > 0]
            depth += 1
            whole = at[pieces.ends[node] >= 0]
            reach[whole] = places[whole] + depth
            more = places[at] + depth < ends[at]
            at, node = at[more], node[more]
        first[places[1:][np.maximum.accumulate(reach)[:-1] <= places[1:]]] = True
        starts = np.flatnonzero(first)
    return starts


def _distinct(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One unit of each kind, the kind of every unit, and the units in the order of their kinds."""
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    letters = _LETTERS[place % LONGEST, data]
    if lengths.max() > LONGEST:
        far = np.flatnonzero(place >= LONGEST)
        letters[far] = mix(letters[far] + _GOLDEN * (place[far] // LONGEST).astype(np.uint64))
    hashes = mix(np.add.reduceat(letters, starts))
    order = np.argsort(hashes)
    new = np.append(True, np.diff(hashes[order]) != 0)
    kinds = np.empty(len(starts), int)
    kinds[order] = np.cumsum(new) - 1
    return order[new], kinds, order


def encode_batch(texts: list[bytes], keys: np.ndarray, pieces: Pieces, first_unit: np.ndarray | None = None) -> list[np.ndarray]:
    """Piece ids of each text; ``keys`` are 64-bit seeds. ``first_unit`` numbers the units of later parts of a text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    if not len(data):
        return [np.empty(0, np.int32) for _ in texts]
    text_starts = np.cumsum(sizes) - sizes
    starts = _units(data, text_starts, pieces)
    lengths = np.diff(starts, append=len(data))
    owner = np.searchsorted(text_starts, starts, side="right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, text_starts)[owner]
    if first_unit is not None:
        number = number + first_unit[owner]
    first, kinds, order_of_kinds = _distinct(data, starts, lengths)

    # The lattices of the distinct units, one after the other. A node is a byte boundary after a unit's start.
    sizes_of = lengths[first]
    base = np.cumsum(sizes_of + 1) - sizes_of - 1
    inside = np.repeat(np.arange(len(first)), sizes_of)
    offset = np.arange(len(inside)) - np.repeat(np.cumsum(sizes_of) - sizes_of, sizes_of)
    letters = data[starts[first][inside] + offset]
    classes = pieces.classes[letters]
    room = sizes_of[inside] - offset
    tails, heads, ids = [], [], []
    at, node = np.arange(len(letters)), np.zeros(len(letters), np.int32)
    tail = base[inside] + offset
    for depth in range(int(sizes_of.max())):
        node = pieces.next[node, classes[at + depth]]
        alive = node > 0
        at, node = at[alive], node[alive]
        ended = pieces.ends[node]
        whole = ended >= 0
        tails.append(tail[at[whole]])
        heads.append(tails[-1] + depth + 1)
        ids.append(ended[whole])
        more = room[at] > depth + 1
        at, node = at[more], node[more]
        if not len(at):
            break
    tails.append(tail)
    heads.append(tail + 1)
    ids.append(pieces.byte_ids[letters])
    tails, heads, ids = map(np.concatenate, (tails, heads, ids))
    order = np.argsort(heads, kind="stable")
    tails, heads, ids = tails[order], heads[order], ids[order]

    # Forward filtering, by distance from the unit's start. Sums are logarithms, which stay in range in units of any length.
    weights = np.log(pieces.weights)[ids]
    total = np.zeros(len(letters) + len(first))
    reach = (heads - np.repeat(base, sizes_of + 1)[heads]).astype(np.min_scalar_type(int(sizes_of.max())))
    by_reach = np.argsort(reach, kind="stable")
    cuts = np.cumsum(np.bincount(reach))
    for a, b in zip(cuts, cuts[1:]):
        edges = by_reach[a:b]
        weights[edges] += total[tails[edges]]
        own = heads[edges]
        begin = np.flatnonzero(np.diff(own, prepend=-1))
        total[own[begin]] = np.logaddexp.reduceat(weights[edges], begin)

    # Backward sampling for every unit at once, equal units side by side. Edges into a node lie together, with running shares from 0 to 1.
    shares = np.exp(weights - total[heads])
    begin = np.flatnonzero(np.diff(heads, prepend=-1))
    running = np.cumsum(shares)
    running -= np.repeat(running[begin] - shares[begin], np.diff(begin, append=len(heads)))
    running += heads
    first_edge, last_edge = np.zeros(len(total), int), np.zeros(len(total), int)
    first_edge[heads[begin]], last_edge[heads[begin]] = begin, np.append(begin[1:], len(heads)) - 1
    waiting, drawn, who = order_of_kinds, [], []
    draws = mix(keys[owner[waiting]] + _GOLDEN * number[waiting].astype(np.uint64))
    floor = base[kinds[waiting]]
    current = floor + sizes_of[kinds[waiting]]
    while len(waiting):
        draws = mix(draws + _GOLDEN)
        edge = np.searchsorted(running, current + (draws >> np.uint64(11)) * 2.0**-53, side="right")
        edge = np.clip(edge, first_edge[current], last_edge[current])
        drawn.append(ids[edge])
        who.append(waiting)
        current = tails[edge]
        left = current > floor
        current, waiting, draws, floor = current[left], waiting[left], draws[left], floor[left]
    counts = np.zeros(len(kinds), int)
    for waiting in who:
        counts[waiting] += 1
    last = np.cumsum(counts) - 1
    out = np.empty(counts.sum(), np.int32)
    for step, (waiting, chosen) in enumerate(zip(who, drawn)):
        out[last[waiting] - step] = chosen
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner, weights=counts, minlength=len(texts)).astype(int))))
    return [out[a:b] for a, b in zip(ends, ends[1:])]


def encode_text(text: bytes, key: int, pieces: Pieces, part: int = 1 << 22) -> np.ndarray:
    """Piece ids of one text of any length, taken in parts that end where a unit does."""
    text, at, done, found = b" " + text, 0, 0, []
    while at < len(text):
        end = _UNIT_START.search(text, at + part)
        own = text[at : end.start() if end else len(text)]
        found += encode_batch([own], np.array([key], np.uint64), pieces, np.array([done]))
        done += len(_units(np.frombuffer(own, np.uint8), np.zeros(1, int), pieces))
        at += len(own)
    return np.concatenate(found)


_loaded: dict[tuple[bytes, float], Pieces] = {}


def load(model: bytes, power: float) -> Pieces:
    """The vocabulary, built once in each worker."""
    if (model, power) not in _loaded:
        _loaded.clear()
        _loaded[model, power] = Pieces(model, power)
    return _loaded[model, power]


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", model: str | None = None,
           power: float = 2.0, seed: int = 0) -> DataFrame:
    """The id, the sampled ``pieces``, their number and ``lossless``: whether decoding gives the text back.

    NULL and empty texts have no pieces. Rows with equal id and text are encoded alike.
    """
    vocabulary = model_bytes(model)
    chosen = documents.select(documents[id_column].alias("id"), F.coalesce(documents[text_column].cast("binary"), F.lit(b"")).alias("text"),
                              F.xxhash64(F.lit(seed), documents[id_column]).alias("key"))
    id_type = chosen.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load(vocabulary, power)
        for batch in batches:
            for part in slices(batch, 1 << 21):
                texts, keys = part.column(1).to_pylist(), np.asarray(part.column(2)).view(np.uint64)
                if len(texts) == 1:
                    found = [encode_text(texts[0], keys[0], table) if texts[0] else np.empty(0, np.int32)]
                else:
                    found = encode_batch([b" " + t if t else t for t in texts], keys, table)
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                same = [table.decode(x) == t for x, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(found)), pa.array(np.diff(offsets).astype(np.int64)), pa.array(same)],
                                                 [id_column, "pieces", "n_pieces", "lossless"])

    return chosen.mapInArrow(run, f"`{id_column}` {id_type}, pieces array<int>, n_pieces long, lossless boolean")


def decode(encoded: DataFrame, *, id_column: str = "doc_id", pieces_column: str = "pieces", model: str | None = None) -> DataFrame:
    """The id and the text of every row of pieces; NULL or no pieces are an empty text."""
    vocabulary = model_bytes(model)
    chosen = encoded.select(encoded[id_column].alias("id"), encoded[pieces_column].alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load(vocabulary, 2.0)
        for batch in batches:
            texts = [table.decode(np.array(x.as_py() or [], int)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string())], [id_column, "text"])

    return chosen.mapInArrow(run, f"`{id_column}` {chosen.schema['id'].dataType.simpleString()}, text string")
