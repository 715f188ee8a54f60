"""Encoding of applicants who arrive after training, from a stored autoencoder.

``train_encoder`` stores the network together with the preparation of its input: for every column the mean
that fills gaps, and a map from values to their scaled rank among the training applicants. ``encode_applicants`` applies
both, so new applicants are neither ranked among each other nor trained on, and get the same codes in any batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.normal import normal_quantile_py
from riskfold.operators import autoencoder as ae
from riskfold.operators.aggregate import unpivot
from riskfold.plans.applicant import MATRIX_COLUMNS, matrix_input
from riskfold.session import job_folder
from riskfold.sources.tables import KEY, SPLIT

#: Points of each column's map from value to scaled rank.
POINTS = 1000


def fit_scaling(matrix: DataFrame, columns: list[str], points: int = POINTS) -> DataFrame:
    """Per column: ``fill``, the mean, and the map from ``bounds`` to ``scaled`` ranks, from one quantile sketch each.

    A value that many rows share gets the middle of their ranks. Without any value, everything maps to 0.
    """
    shares = [i / points for i in range(points + 1)]
    cells = unpivot(matrix, [], columns, value_type="double").groupBy("column_name").agg(
        F.avg("value").alias("fill"), F.percentile_approx("value", shares, 10 * points).alias("bounds"))
    top = normal_quantile_py(1 - 0.5 / (points + 1))
    ranks = np.array([normal_quantile_py((i + 0.5) / (points + 1)) / top for i in range(points + 1)])
    rows = []
    for r in cells.collect():  # one row of bounded size per column
        bounds, first, counts = np.unique(np.array(r["bounds"] or [0.0]), return_index=True, return_counts=True)
        middle = (first + (counts - 1) / 2) if r["bounds"] else np.array([points / 2])
        rows.append((r["column_name"], r["fill"] or 0.0, bounds.tolist(), np.interp(middle, np.arange(points + 1), ranks).tolist()))
    return matrix.sparkSession.createDataFrame(rows, "column_name string, fill double, bounds array<double>, scaled array<double>")


def scale(matrix: DataFrame, scaling: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep``, then every column scaled by its stored map, then their missing flags (0 or 1)."""
    maps = {r["column_name"]: (r["fill"], np.array(r["bounds"]), np.array(r["scaled"])) for r in scaling.collect()}
    flags = [f"flag_missing_{c}" for c in columns]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = rows[keep].copy()
            for c, flag in zip(columns, flags):
                fill, bounds, scaled = maps[c]
                out[c] = np.interp(rows[c].fillna(fill), bounds, scaled)
                out[flag] = rows[c].isna().astype(float)
            yield out[[*keep, *columns, *flags]]

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in matrix.select(*keep).schema.fields)
    return matrix.select(*keep, *columns).mapInPandas(apply, ", ".join([kept, *[f"{c} double" for c in columns + flags]]))


def train_encoder(matrix: DataFrame, columns: list[str], path: str, config: ae.AutoencoderConfig | None = None) -> None:
    """Train the denoising autoencoder on ``matrix`` and store it with its input scaling at ``path``."""
    spark = matrix.sparkSession
    fit_scaling(matrix, columns).write.mode("overwrite").parquet(f"{path}/scaling")
    scaled = scale(matrix, spark.read.parquet(f"{path}/scaling"), columns, [KEY])
    params = ae.train(scaled, scaled.columns[1:], config or ae.AutoencoderConfig())
    spark.createDataFrame([(bytearray(ae.pack(params)),)], "weights binary").write.mode("overwrite").parquet(f"{path}/weights")


def encode_applicants(matrix: DataFrame, columns: list[str], path: str) -> DataFrame:
    """``SK_ID_CURR``, the hidden ``activations`` and the ``reconstruction_mse`` of every row, from the encoder stored at ``path``."""
    spark = matrix.sparkSession
    scaled = scale(matrix, spark.read.parquet(f"{path}/scaling"), columns, [KEY])
    params = ae.unpack(bytes(spark.read.parquet(f"{path}/weights").first()["weights"]))
    return ae.encode(scaled, scaled.columns[1:], params, keep=[KEY])


def encode_new_applicants(spark: SparkSession, data_dir: str, out_dir: str | None = None, config: ae.AutoencoderConfig | None = None) -> DataFrame:
    """Train and store the encoder on the training applicants, then encode the test applicants from the store."""
    path = job_folder(spark, "encoder", out_dir)
    matrix = matrix_input(spark, data_dir)
    train_encoder(matrix.where(F.col(SPLIT) == "train"), MATRIX_COLUMNS, path, config)
    return encode_applicants(matrix.where(F.col(SPLIT) == "test"), MATRIX_COLUMNS, path)
