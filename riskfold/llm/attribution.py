"""Token counts of the sections of a document, from one encoding of the whole document.

Cutting a text into sections and encoding each gives other tokens than the text as a whole. Here the
whole text is encoded once, every token's span is joined with the sections' spans, and a token that
crosses a boundary is allocated by an explicit rule, so the sections' counts add up to the total.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import pieces

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before pieces are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")
#: White space too long for the pattern, whose search for its end would overflow the stack.
_LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


class Tokenizer:
    """Token spans of whole texts."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = [line.split() for line in ranks.splitlines() if line]
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.lengths = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        """Tokens of the whole text, as the pattern splits it.

        The pattern makes one unit of a run of white space, without its last character if a word
        follows. Long runs are cut out and encoded as such units.
        """
        tokens, at = [], 0
        for gap in _LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            tokens += self.encoding.encode_ordinary(text[at : gap.start()])
            tokens += self.encoding._encode_single_piece(text[gap.start() : end])
            at = end
        return tokens + self.encoding.encode_ordinary(text[at:])

    def ends(self, text: str) -> np.ndarray:
        """The byte at which each token ends."""
        return np.cumsum(self.lengths[np.array(self.encode(text), np.int64)])


def allocate(ends: np.ndarray, starts_of: np.ndarray, ends_of: np.ndarray, rule: str = "first") -> np.ndarray:
    """Index of the section that each token goes to, or -1 for tokens outside all sections.

    Sections are sorted and don't overlap. A token that touches several goes to the ``first``, the
    ``last`` or the one that holds ``most`` of it (the first of equals).
    """
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    if not len(starts_of):
        return np.full(len(ends), -1)
    low = np.searchsorted(ends_of, starts, side="right")  # first section that ends after the token's start
    high = np.searchsorted(starts_of, ends, side="left") - 1  # last section that starts before its end
    chosen = np.where(low <= high, high if rule == "last" else low, -1)
    if rule == "most":
        for i in np.flatnonzero(low < high):
            own = np.arange(low[i], high[i] + 1)
            chosen[i] = own[np.argmax(np.minimum(ends_of[own], ends[i]) - np.maximum(starts_of[own], starts[i]))]
    return chosen


def count_tokens(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", sections_column: str | None = None,
                 rule: str = "first", ranks: str | None = None) -> DataFrame:
    """``n_tokens`` of every row's whole text, and ``sections`` with the span and tokens of each.

    ``sections_column`` holds sorted spans that don't overlap, as an array of (start, end) in
    characters; without it, the lines that aren't empty are the sections. ``n_outside`` counts tokens
    that touch no section, such as line breaks. NULL and empty texts have no tokens. Repeated rows are
    counted each on its own, and an empty table gives an empty one.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        vocabulary = file.read()
    spans = F.lit(None).cast("array<struct<start: long, end: long>>") if sections_column is None else documents[sections_column].cast("array<struct<start: long, end: long>>")
    chosen = documents.select(documents[id_column].alias("id"), F.coalesce(documents[text_column], F.lit("")).alias("text"), spans.alias("spans"))
    given = sections_column is not None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(vocabulary)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())]))
        for batch in batches:
            for part in pieces(batch):
                totals, outside, offsets, columns = [], [], [0], ([], [], [])
                for text, own in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data = np.frombuffer(text.encode(), np.uint8)
                    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # the byte of each character
                    if given:
                        places = np.array([(x["start"], x["end"]) for x in own or []], int).reshape(-1, 2)
                        first, last = places.T
                    else:
                        breaks = np.flatnonzero(data[characters[:-1]] == 10)
                        first, last = np.append(0, breaks + 1), np.append(breaks, len(characters) - 1)
                        first, last = first[last > first], last[last > first]
                    ends = tokenizer.ends(text)
                    where = allocate(ends, characters[first], characters[last], rule)
                    totals.append(len(ends))
                    outside.append(int((where < 0).sum()))
                    offsets.append(offsets[-1] + len(first))
                    for column, values in zip(columns, (first, last, np.bincount(where[where >= 0], minlength=len(first)))):
                        column.append(values)
                fields = [pa.array(np.concatenate(c).astype(np.int64)) for c in columns]
                sections = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "end", "n_tokens"])).cast(kind)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(totals, pa.int64()), pa.array(outside, pa.int64()), sections], [id_column, "n_tokens", "n_outside", "sections"])

    id_type = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(count, f"`{id_column}` {id_type}, n_tokens long, n_outside long, sections array<struct<start: long, end: long, n_tokens: long>>")
