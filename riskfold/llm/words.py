"""Vectorised words of UTF-8 texts, and the mapping of document functions over a table.

A text is handled as its UTF-8 bytes. Which bytes belong to words is a table of 256 booleans;
multi-byte characters are always word characters, so no character is ever cut. Every word gets a
64-bit hash of its bytes, usually with A-Z read as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts are hashed in windows of about this many bytes, so a very long text needs little memory.
WINDOW = 1 << 20

BLANKS = b" \t\n\x0b\x0c\r"

_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_class(members: bytes, *, invert: bool = False) -> np.ndarray:
    """A table of 256 booleans that is true for the given bytes, or for all others."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return ~table if invert else table


_exact_letters = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_letters = _exact_letters.copy()
_letters[0x41:0x5B] = _letters[0x61:0x7B]


class WordBytes:
    """Which bytes belong to words (``inside``) and what each adds to a word's hash. With ``exact``, A-Z differ from a-z."""

    def __init__(self, inside: np.ndarray, exact: bool = False):
        self.inside, self.letters = inside, np.where(inside, _exact_letters if exact else _letters, np.uint64(0))


#: Everything except ASCII white space.
NON_BLANK = WordBytes(byte_class(BLANKS, invert=True))
#: The same, for words taken as they stand.
NON_BLANK_EXACT = WordBytes(NON_BLANK.inside, exact=True)
#: ASCII letters and digits, and every byte of a multi-byte character.
ALPHANUMERIC = WordBytes(byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_up = _powers(_MULTIPLIER, 1 << 12)
_down = _powers(pow(_MULTIPLIER, -1, 1 << 64), 1 << 12)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    if not len(flags):
        return np.empty(0, int), np.empty(0, int)
    edges = np.flatnonzero(flags[1:] != flags[:-1]) + 1
    if flags[0]:
        edges = np.concatenate(([0], edges))
    if flags[-1]:
        edges = np.concatenate((edges, [len(flags)]))
    return edges[::2], edges[1::2]


def _window(data: np.ndarray, members: WordBytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    global _up, _down
    if len(data) > len(_up):
        size = 1 << int(len(data)).bit_length()
        _up, _down = _powers(_MULTIPLIER, size), _powers(pow(_MULTIPLIER, -1, 1 << 64), size)
    starts, ends = runs(members.inside[data])
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    return starts, ends, mix(np.add.reduceat(members.letters[data] * _up[: len(data)], starts) * _down[starts])


def words(text: bytes, members: WordBytes = NON_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (byte offsets) and hash of each word of a text."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= WINDOW:
        return _window(data, members)
    found, at = [], 0
    while at < len(data):
        end = min(at + WINDOW, len(data))
        while end < len(data) and members.inside[data[end]]:
            end += 1
        starts, ends, hashes = _window(data[at:end], members)
        found.append((starts + at, ends + at, hashes))
        at = end
    return tuple(np.concatenate(x) for x in zip(*found))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; a shorter, non-empty text is one run."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(_MULTIPLIER) + hashes[i : i + count]
    return mix(total + np.uint64(width))


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Booleans of ``length`` places, true inside any of the half-open ranges."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def map_texts(documents: DataFrame, function: Callable[[bytes], tuple], schema: str, *,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, then what ``function`` returns for its UTF-8 text.

    A NULL text is passed as empty. ``schema`` names the columns after the id.
    """
    chosen = documents.select(documents[id_column].alias("id"),
                              F.coalesce(documents[text_column].cast("binary"), F.lit(b"")).alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()
    out = StructType.fromDDL(f"`{id_column}` {id_type}, {schema}")
    arrow = to_arrow_schema(out)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                values = [function(text.as_py()) for text in piece.column(1)]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*values), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([piece.column(0), *columns], schema=arrow)

    return chosen.mapInArrow(mapped, out)


def pieces(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts (second column) hold about ``size`` bytes, or one longer text."""
    lengths = np.asarray(pa.compute.binary_length(batch.column(1)).fill_null(0))
    groups = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)

