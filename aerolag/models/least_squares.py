"""Least squares from Gram matrices.

The sums of products of ``(1, inputs, label)`` are sufficient statistics for a linear fit and its
error. They are additive across partitions, so one pass fits any number of groups, folds and
penalties without shuffling a group's rows together.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from aerolag.functions.sql_text import quoted
from aerolag.operators.metrics import LABEL

# Pickle the executor-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_OPEN_GROUPS = 512
_MERGE_TASKS = 64
_RELATIVE_TOLERANCE = 1e-11


def compute_gram_matrices(
    df: DataFrame, group_col: str, inputs: Sequence[str]
) -> DataFrame:
    """Return the flattened ``gram`` matrix of the SQL expressions ``inputs`` for each value of ``group_col``."""
    examples_df = df.selectExpr(
        f"{quoted(group_col)} AS key",
        f"array({', '.join(['1D', *inputs, LABEL])}) AS example",
    )
    partial_df = examples_df.mapInArrow(
        _compute_partial_grams, f"key {examples_df.dtypes[0][1]}, gram array<double>"
    )
    return merge_grams(partial_df).withColumnRenamed("key", group_col)


def merge_grams(partial_df: DataFrame) -> DataFrame:
    """Sum ``gram`` per ``key`` in two salted stages, so no task receives a matrix from every task of a large scan."""
    salt = pmod(F.hash("gram"), _MERGE_TASKS).alias("lane")
    merged_df = partial_df.select("key", salt, array_to_vector("gram").alias("gram"))
    for keys in (["key", "lane"], ["key"]):
        merged_df = merged_df.groupBy(*keys).agg(
            Summarizer.sum(col("gram")).alias("gram")
        )
    return merged_df.select("key", vector_to_array("gram").alias("gram"))


def collect_grams(
    df: DataFrame, group_col: str, inputs: Sequence[str]
) -> dict[object, np.ndarray]:
    """Collect ``compute_gram_matrices`` to the driver. Intended for a small, fixed set of groups, such as folds."""
    return collect_gram_dict(compute_gram_matrices(df, group_col, inputs))


def collect_gram_dict(grams_df: DataFrame) -> dict[object, np.ndarray]:
    table = grams_df.toArrow()
    return {
        key.as_py(): _reshape_square(gram.values.to_numpy())
        for key, gram in zip(table[0], table[1])
    }


def solve_per_group(grams_df: DataFrame, penalty: float) -> DataFrame:
    """Solve each group's ridge regression on the executors, replacing ``gram`` with ``coefficients``."""
    group_col, group_type = grams_df.dtypes[0]

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solutions = [
                solve_ridge(_reshape_square(gram.values.to_numpy()), penalty)
                for gram in batch["gram"]
            ]
            yield pa.record_batch(
                {
                    group_col: batch[group_col],
                    "coefficients": pa.array(solutions, pa.list_(pa.float64())),
                }
            )

    return grams_df.mapInArrow(
        solve_partition, f"{quoted(group_col)} {group_type}, coefficients array<double>"
    )


def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Return the intercept followed by one coefficient per input, on the input's original scale.

    ``penalty`` shrinks the standardised coefficients as if that many rows with no signal were added.
    Constant inputs get a coefficient of 0, and collinear inputs share their weight.
    """
    coefficients = np.zeros(len(gram) - 1)
    n = gram[0, 0]
    if n == 0:
        return coefficients
    means = gram[0] / n
    covariance = gram / n - np.outer(means, means)
    nonconstant = np.flatnonzero(
        covariance.diagonal()[:-1] > _RELATIVE_TOLERANCE * gram.diagonal()[:-1] / n
    )
    scale = np.sqrt(covariance.diagonal()[nonconstant])
    system = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
        scale, scale
    ) + penalty / n * np.eye(len(nonconstant))
    coefficients[nonconstant] = (
        np.linalg.lstsq(
            system, covariance[nonconstant, -1] / scale, rcond=_RELATIVE_TOLERANCE
        )[0]
        / scale
    )
    coefficients[0] = means[-1] - coefficients @ means[:-1]
    return coefficients


def mean_squared_error(gram: np.ndarray, coefficients: np.ndarray) -> float:
    """Return the MSE of ``coefficients`` on the rows aggregated in ``gram``, or 0 if there are none."""
    residual_weights = np.append(coefficients, -1.0)
    return (
        max(0.0, float(residual_weights @ gram @ residual_weights / gram[0, 0]))
        if gram[0, 0]
        else 0.0
    )


def _reshape_square(values: np.ndarray) -> np.ndarray:
    return values.reshape(math.isqrt(len(values)), -1)


def _compute_partial_grams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    grams: dict[object, np.ndarray] = {}

    def flush(key_type: pa.DataType) -> pa.RecordBatch:
        flat_grams = pa.array(
            [gram.ravel() for gram in grams.values()], pa.list_(pa.float64())
        )
        output_batch = pa.record_batch(
            {"key": pa.array(list(grams), key_type), "gram": flat_grams}
        )
        grams.clear()
        return output_batch

    for batch in batches:
        if not len(batch):
            continue
        keys = batch["key"].dictionary_encode(null_encoding="encode")
        codes = keys.indices.to_numpy()
        examples = (
            batch["example"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), -1)[np.argsort(codes, kind="stable")]
        )
        for key, block in zip(
            keys.dictionary.to_pylist(),
            np.split(examples, np.cumsum(np.bincount(codes))),
        ):
            grams[key] = grams.get(key, 0.0) + block.T @ block
            if len(grams) >= _MAX_OPEN_GROUPS:
                yield flush(keys.dictionary.type)
    if grams:
        yield flush(keys.dictionary.type)
