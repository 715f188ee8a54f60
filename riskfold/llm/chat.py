"""Chat transcripts as training windows of a bounded number of tokens.

A conversation that fits the budget is one window. A longer one is cut at turns: the running sum of its
turns' tokens is divided into equal stretches, and the turns that end in the same stretch form a window. Since this needs
sums only, a very long conversation is spread over many tasks. Every later window starts with the
system turn and with as many of the turns before it as the history allows. Both only give context:
the loss mask covers each assistant turn once, in the window where it is new.

Turns are written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. So that no
text can end a turn, a backslash is put into ``<|`` (and one more into ``<\\|`` and so on), which reading takes out again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from riskfold.llm.attribution import RANKS, Tokenizer
from riskfold.llm.words import pieces
from riskfold.operators.ranking import exact_positions

START, END = "<|im_start|>", "<|im_end|>\n"
#: Longer runs of white space are counted in slices, as one match of the tokenizer's pattern can't be that long.
BLANK_RUN = 1000
#: Turns whose tokens are summed in one task.
SLICE = 1000


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role(role: Column) -> Column:
    """A role on one line: backslashes double, and a line break becomes a backslash with an n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def count_tokens(turns: DataFrame, ranks: str | None = None) -> DataFrame:
    """Adds ``tokens``, the tokens of ``written``; it must be the second column."""
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        vocabulary = file.read()
    blanks = re.compile(rf"(\s{{{BLANK_RUN}}})")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = Tokenizer(vocabulary).encoding
        for batch in batches:
            for part in pieces(batch):
                tokens = [sum(len(encoding.encode_ordinary(p)) for p in blanks.split(text)) for text in part.column(1).to_pylist()]
                yield part.append_column("tokens", pa.array(tokens, pa.int64()))

    return turns.mapInArrow(count, StructType([*turns.schema.fields, StructField("tokens", LongType())]))


def windows(conversations: DataFrame, *, budget: int = 4096, history: int = 512, id_column: str = "conv_id", turn_column: str = "turn",
            role_column: str = "role", text_column: str = "text", target: str = "assistant", ranks: str | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens over all conversations.

    Each has ``window`` (the number of its first new turn), ``formatted`` text, ``loss`` (start and length, in code points, of
    every new turn of the role ``target``), ``n_repeated`` turns that begin it as context, ``n_turns`` new ones after these, and ``n_tokens``.
    Turns are never cut, so a turn that alone exceeds what the system turn and the history leave gives a longer window.

    NULL roles and texts are empty, rows with a NULL turn come first, and a NULL id is a conversation of its own. Rows
    with the same turn are ordered by role and text; repeated rows are repeated turns. Without rows there are no windows.
    """
    role, text = (F.coalesce(conversations[c].cast("string"), F.lit("")) for c in (role_column, text_column))
    written = F.concat(F.lit(START), _role(role), F.lit("\n"), escape(text), F.lit(END))
    turns = conversations.select(conversations[id_column].alias("id"), written.alias("written"), conversations[turn_column].alias("turn"),
                                 (role == target).alias("is_target"), (role == "system").alias("is_system"), (F.char_length(_role(role)) + len(START) + 1).alias("skip"))
    placed = exact_positions(count_tokens(turns, ranks), ["id"], [F.asc_nulls_first("turn"), F.asc("written"), F.asc("tokens")], name="place").drop("turn")

    # Running sums of tokens: within slices of turns, then over the slices' totals.
    placed = placed.withColumn("slice", F.floor(F.col("place") / SLICE))
    totals = placed.groupBy("id", "slice").agg(F.sum("tokens").alias("sum"), F.max(F.when((F.col("place") == 0) & F.col("is_system"), F.col("tokens"))).alias("system"))
    whole = Window.partitionBy("id")
    totals = totals.select(F.struct("id").alias("group"), F.col("slice").alias("of"), F.coalesce(F.max("system").over(whole), F.lit(0)).alias("system"), F.sum("sum").over(whole).alias("total"),
                           F.coalesce(F.sum("sum").over(whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    running = F.sum("tokens").over(Window.partitionBy("id", "slice").orderBy("place"))
    summed = (placed.withColumn("running", running).withColumn("own", F.struct("id"))
              .join(totals, (F.col("own") == F.col("group")) & (F.col("slice") == F.col("of")))
              .withColumn("end", F.col("before") + F.col("running")).withColumn("start", F.col("end") - F.col("tokens")))

    # Turns of at most half the room that end in the same stretch of that length fit the room; a longer turn stands alone.
    stretch = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("system")) / 2))
    fits = F.col("total") <= budget
    summed = (summed.withColumn("stretch", F.when(fits, 0).otherwise(F.floor((F.col("end") - 1) / stretch)))
              .withColumn("alone", ~fits & (F.col("tokens") > stretch))
              .select("own", "written", "place", "start", "end", "tokens", "skip", "is_target", "stretch", "alone", (F.col("is_system") & (F.col("place") == 0)).alias("leads"))
              .checkpoint())
    key = ["own", "stretch", "alone"]
    turn = F.struct("place", "written", "tokens", "skip", "is_target")
    new = summed.select(*key, turn.alias("turn"), F.lit(True).alias("new"))
    later = summed.groupBy(*key).agg(F.min("start").alias("from"), F.min("place").alias("first")).where("first > 0")
    # A window's history lies in the two stretches of that many tokens before it, so each is joined by two keys.
    size = max(history, 1)
    asked = later.withColumn("part", F.explode(F.array(F.floor(F.col("from") / size), F.floor(F.col("from") / size) - 1)))
    known = summed.where("not leads").select(F.col("own").alias("group"), F.floor(F.col("start") / size).alias("in"), "start", "end", turn.alias("turn"))
    before = (asked.join(known, (F.col("own") == F.col("group")) & (F.col("part") == F.col("in")) & (F.col("end") <= F.col("from")) & (F.col("start") >= F.col("from") - history))
              .select(*key, "turn", F.lit(False).alias("new")))
    leading = summed.where("leads").select(F.col("own").alias("group"), turn.alias("turn"))
    before = before.unionByName(later.join(leading, F.col("own") == F.col("group")).select(*key, "turn", F.lit(False).alias("new")))

    turns = F.array_sort(F.collect_list(F.struct("turn.place", "turn.written", "turn.tokens", "turn.skip", "turn.is_target", "new")))
    grouped = new.unionByName(before).groupBy(*key).agg(turns.alias("turns"))
    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss")), lambda known, t: F.struct(
        (known["at"] + F.char_length(t["written"])).alias("at"),
        F.when(t["new"] & t["is_target"], F.array_append(known["loss"], F.struct((known["at"] + t["skip"]).alias("start"), (F.char_length(t["written"]) - t["skip"] - len(END)).alias("length"))))
        .otherwise(known["loss"]).alias("loss")))
    repeated = F.size(F.filter("turns", lambda t: ~t["new"]))
    return grouped.select(F.col("own.id").alias(id_column), F.element_at(F.filter("turns", lambda t: t["new"]), 1)["place"].alias("window"),
                          F.array_join("turns.written", "").alias("formatted"), spans["loss"].alias("loss"), repeated.alias("n_repeated"),
                          (F.size("turns") - repeated).alias("n_turns"), F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"))


def _rest(text: Column, start: Column | int) -> Column:
    """The text from a place on, counted from 1."""
    return F.substring(text, start, 1 << 30)


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted window, as they were given."""
    turns = F.split(formatted, re.escape(END.strip()) + "\n", -1)
    turns = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: _rest(t, len(START) + 1))
    return F.transform(turns, lambda t: F.struct(_read_role(F.substring_index(t, "\n", 1)).alias("role"),
                                                 unescape(_rest(t, F.instr(t, "\n") + 1)).alias("text")))


def digests(found: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation, read back from its windows: turns, hashes of all turns and of all text under the loss mask, and sizes.

    ``turns_sha256`` covers role, line break, text and line break of each turn, ``loss_sha256`` only the texts that count.
    Windows are hashed in order as they stream by, so a conversation of any length needs the memory of one window.
    """
    text = F.col("formatted")
    turns = read_turns(text)
    loss = F.transform("loss", lambda s: unescape(F.substring(text, s["start"] + 1, s["length"])))
    parts = found.select(found[id_column].alias("id"), "window", F.slice(turns, F.col("n_repeated") + 1, F.greatest("n_turns", F.lit(0))).alias("turns"),
                         loss.alias("loss"), F.char_length("formatted").alias("chars"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in part.columns)) for batch in batches for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)))
        for own, windows_of in groupby(rows, key=lambda r: r[0]):
            whole, target, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, new, counted, length in windows_of:
                n_turns, chars = n_turns + len(new), chars + length
                for turn in new:
                    whole.update(f"{turn['role']}\n{turn['text']}\n".encode())
                for piece in counted:
                    loss_chars += len(piece)
                    target.update(piece.encode())
            yield pa.RecordBatch.from_pylist([{"id": own, "n_turns": n_turns, "turns_sha256": whole.hexdigest(), "loss_chars": loss_chars,
                                               "loss_sha256": target.hexdigest(), "formatted_chars": chars}], schema=kind)

    id_type = parts.schema["id"].dataType.simpleString()
    columns = f"`{id_column}` {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    kind = to_arrow_schema(StructType.fromDDL(columns.replace(f"`{id_column}`", "id")))
    return parts.repartition("id").sortWithinPartitions("id", "window").mapInArrow(read, columns)
