"""Removal of lines that many documents repeat, on an index of sorted runs.

A line's key is the line without white space at its ends and with A-Z in lower case; the index
knows it by a 128-bit hash. Documents enter in batches, the largest ids first. A batch's keys are
merge-anti-joined with the keys that are settled (already found in enough documents with larger
ids), and the rest become a new sorted run at level 0. When a level has ``fanout`` runs they are
compacted into one run of the next level, which is when keys become settled. After the last batch
each key's number of documents and its largest document are known.

Everything here is DataFrame code. The index holds one small row per distinct key and batch, and
the only unbounded groups, the documents of one line, are aggregated before they are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import remove_folder, shared_root

_BLANKS = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends, A-Z in lower case, other letters as they are."""
    bare = F.trim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _CAPITALS, _CAPITALS.lower()))


class LineRuns:
    """Levelled sorted runs of line keys: hash, number of documents, largest document."""

    def __init__(self, spark: SparkSession, folder: str, *, min_documents: int = 3, fanout: int = 2):
        self.spark, self.folder = spark, folder
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.repartition(*_HASH).sortWithinPartitions(*_HASH).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.parquet(*paths).groupBy(*_HASH)
                .agg(F.sum("documents").alias("documents"), F.max("last_document").alias("last_document")))

    def add(self, keys: DataFrame) -> None:
        """Add a batch of distinct (h1, h2, document) rows; its documents come before all earlier ones."""
        run = keys.groupBy(*_HASH).agg(F.count("*").alias("documents"), F.max("document").alias("last_document"))
        compacted = [path for level in self.levels[1:] for path in level]
        if compacted:
            settled = self.spark.read.parquet(*compacted).where(F.col("documents") >= self.min_documents)
            run = run.join(settled.hint("merge"), _HASH, "left_anti")
        self._write(run, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            for path in full:
                remove_folder(self.spark, path)
            level += 1

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_documents`` documents, with the largest of these."""
        paths = [path for level in self.levels for path in level]
        return self._merged(paths).where(F.col("documents") >= self.min_documents)


def drop_repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                        min_length: int = 20, min_documents: int = 3, batches: int = 4, fanout: int = 2, folder: str | None = None) -> DataFrame:
    """All columns of ``documents``, the text without repeated lines, plus ``n_lines`` and ``n_dropped``.

    A line goes if its key has ``min_length`` characters or more and is found in ``min_documents``
    documents or more, except in the document with the largest id among these. A NULL or empty text
    is one empty line and comes back as an empty text. Ids are numbers; repeated rows of one id are one
    document for counting, and each row is cut by itself. Rows without an id keep their lines and
    do not count. Columns of the input called ``n_lines`` or ``n_dropped`` are replaced. The runs go to ``folder``, or to a
    new one in the session's shared folder, and are needed until the result has been used.
    """
    spark = documents.sparkSession
    folder = folder or f"{shared_root(spark)}/line-runs-{uuid.uuid4().hex}"
    document, text = documents[id_column], F.coalesce(documents[text_column], F.lit(""))

    bounds = documents.agg(F.percentile_approx(document, [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum((F.when(F.col("document") <= b, 1).otherwise(0) for b in sorted(set(bounds))), F.lit(0))
    key = line_key(F.col("line"))
    lines = (documents.where(document.isNotNull())
             .select(document.alias("document"), F.xxhash64(text).alias("body"), F.posexplode(F.split(text, "\n", -1)).alias("place", "line"))
             .select("document", "body", "place", key.alias("key")).where(F.char_length("key") >= min_length)
             .select("document", "body", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), batch.alias("batch")))
    lines.write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder, min_documents=min_documents, fanout=fanout)
    for number in range(len(set(bounds)) + 1):
        runs.add(lines.where(F.col("batch") == number).select(*_HASH, "document").distinct())

    dropped = (lines.join(runs.frequent(), _HASH).where(F.col("document") < F.col("last_document"))
               .groupBy("document", "body").agg(F.sort_array(F.collect_set("place")).alias("places")))
    kept_columns = [documents[c] for c in documents.columns if c not in ("n_lines", "n_dropped", text_column)]
    whole = documents.select(F.struct(*kept_columns).alias("row"), document.alias("document"), text.alias("text"), F.xxhash64(text).alias("body"))
    parts = F.split("text", "\n", -1)
    # What lies between two dropped places stays.
    between = F.zip_with(F.concat(F.array(F.lit(-1)), "places"), F.concat("places", F.array(F.size("lines"))),
                         lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1))
    return (whole.join(dropped, ["document", "body"], "left").withColumn("lines", parts)
            .select("row.*",
                    F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(between), "\n")).alias(text_column),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
            .select(*(c for c in documents.columns if c not in ("n_lines", "n_dropped")), "n_lines", F.greatest("n_dropped", F.lit(0).cast("long")).alias("n_dropped")))
