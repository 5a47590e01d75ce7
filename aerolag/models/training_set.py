"""Labelled training data, encoded once and shared by all fits of a cross-validation."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from aerolag.functions.sql_text import quoted
from aerolag.models.encoding import (
    FIT_COLUMN,
    EffectLookup,
    Encoder,
    FeatureNames,
    PerFitFeatures,
    encode_folds,
)
from aerolag.models.fold_grams import compute_grams_by_fit
from aerolag.models.learners import VECTOR_COLUMN, with_feature_vector
from aerolag.models.regressors import FEATURE_STEPS, WIDEST_STEP
from aerolag.operators.columns import ROW_ID, with_expressions
from aerolag.operators.metrics import LABEL
from aerolag.operators.splitting import FOLD
from aerolag.runtime import cached, materialize

MIN_TASK_ROWS = 5_000
MAX_TASK_ROWS = 1_000_000

# Datasets with up to this many rows are cached with all their columns.
MAX_WIDE_ROWS = 250_000

# Feature vectors are checkpointed only if their total size across all fits is within this limit.
MAX_STORED_BYTES = 4 * 1024**3
_STORED_ROW_BYTES = 80

# Row hash over all columns except the label.
CONTENT_COLUMN = "_content"


@dataclass
class TrainingSet:
    """Encoded ``rows`` with ``label`` and ``fold`` columns. Closing ``caches`` unpersists the cached data.

    When ``lookup`` is set, ``narrow`` has a join key in place of each broadcastable list of effects.
    """

    narrow: DataFrame
    lookup: EffectLookup | None
    names: FeatureNames
    features: PerFitFeatures
    fold_sizes: Sequence[int]
    encoder: Encoder
    caches: ExitStack
    many_trials: bool = False
    _results: dict = field(default_factory=dict, init=False)
    _locks: dict = field(default_factory=dict, init=False)

    @cached_property
    def rows(self) -> DataFrame:
        return self.lookup.join_small(self.narrow) if self.lookup else self.narrow

    @property
    def n_folds(self) -> int:
        """The number of folds, which is also the index of the fit that trains on all folds."""
        return len(self.fold_sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.fold_sizes)

    def n_examples(self, fit_index: int) -> int:
        return sum(
            size for fold, size in enumerate(self.fold_sizes) if fold != fit_index
        )

    def examples(self, fit_index: int) -> DataFrame:
        """Return the training rows of a fit, with that fit's features."""
        return self._seen_by(str(fit_index)).filter(f"{FOLD} != {FIT_COLUMN}")

    def left_out(self, fit_index: int | None = None) -> DataFrame:
        """Return the held-out rows of one fold, or of all folds, with their out-of-fold features."""
        rows = self._seen_by(FOLD)
        return rows if fit_index is None else rows.filter(f"{FOLD} = {fit_index}")

    def for_trees(self) -> TrainingSet:
        """Return this training set with its encoded rows cached, since tree training makes many passes.

        Rows are partitioned and sorted by their content hash, so a seed yields the same trees regardless
        of input partitioning, even if a lost partition is recomputed. Large datasets are cached in their
        ``narrow`` form, before the lookup join.
        """

        def repartition_and_cache() -> TrainingSet:
            rows, lookup = (
                (self.narrow, self.lookup)
                if self.n_rows > MAX_WIDE_ROWS
                else (self.rows, None)
            )
            partitioned_df = rows.repartition(
                _task_count(rows, self.n_rows), CONTENT_COLUMN
            ).sortWithinPartitions(CONTENT_COLUMN)
            self.caches.enter_context(cached(partitioned_df)).count()
            return replace(self, narrow=partitioned_df, lookup=lookup)

        return self._once("trees", repartition_and_cache)

    def vectors(self, input_cols: Sequence[str], fit_index: int) -> DataFrame:
        """Return the training rows of a fit as Spark ML feature vectors and labels.

        Spark ML evaluates them several times per fit and ships their plan with every task at every tree
        level. With ``many_trials`` they are checkpointed, which preserves partitioning and row order and
        therefore yields the same trees.
        """

        def assemble_vectors() -> DataFrame:
            return with_feature_vector(
                self.for_trees().examples(fit_index), input_cols
            ).select(VECTOR_COLUMN, LABEL)

        n_bytes = self.n_folds * self.n_rows * (_STORED_ROW_BYTES + 8 * len(input_cols))
        can_checkpoint = (
            n_bytes <= MAX_STORED_BYTES
            and self.narrow.sparkSession.sparkContext.getCheckpointDir()
        )
        if self.many_trials and can_checkpoint:
            return self._once(
                ("vectors", fit_index, *input_cols),
                lambda: assemble_vectors().checkpoint(),
            )
        return assemble_vectors()

    def gram(
        self, input_cols: Sequence[str], fit_index: int, left_out: bool
    ) -> np.ndarray:
        """Return the Gram matrix of a fit's training or held-out rows. All calls share a single pass."""
        grams = self._once(
            "grams",
            lambda: compute_grams_by_fit(
                self.rows, self.names, self.features, self.n_folds + 1
            ),
        )
        term_indices = {
            term: index
            for index, term in enumerate(
                FEATURE_STEPS[WIDEST_STEP](self.names), start=1
            )
        }
        selected_indices = [0, *(term_indices[term] for term in input_cols), -1]
        return grams[fit_index, left_out][np.ix_(selected_indices, selected_indices)]

    def _once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Memoize a result across concurrent trials: the first caller computes it while the others block."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def _seen_by(self, fit_expr: str) -> DataFrame:
        return with_expressions(
            self.rows.selectExpr("*", f"{fit_expr} AS {FIT_COLUMN}"), self.features.sql
        )


@contextmanager
def training_set(
    rows: DataFrame,
    n_folds: int,
    n_rows: int | None = None,
    keep: Sequence[str] = (),
    scope: str | None = None,
    linear_only: bool = False,
    many_trials: bool = False,
) -> Iterator[TrainingSet]:
    """Encode rows with ``row_id``, ``fold`` and ``label`` columns. All other columns are candidate features.

    ``keep`` lists feature columns to also retain under their original names. Passing a known ``n_rows``
    avoids a count. See ``FeaturePlan`` for ``scope``. A large input is scanned several times rather than
    cached, so materialize it first if it is expensive to compute. ``linear_only`` drops the content hash
    before shuffling and materializing; tree models partition by that hash, so they cannot use the result.
    See ``TrainingSet.vectors`` for ``many_trials``.
    """
    content_hash = xxhash64(*(quoted(name) for name in rows.columns if name != LABEL))
    n_rows = rows.count() if n_rows is None else n_rows
    # On a large dataset, each fit runs its own broadcast join with the small effect tables.
    n_broadcasts = n_folds + 1 if n_rows > MAX_WIDE_ROWS else 1
    with ExitStack() as caches:
        source_df = rows.withColumn(CONTENT_COLUMN, content_hash)
        if n_rows <= MAX_WIDE_ROWS:
            # Cache a small table for the repeated passes, with as much parallelism as its size justifies.
            source_df = caches.enter_context(
                cached(source_df.repartition(_task_count(rows, n_rows), CONTENT_COLUMN))
            )
        encoding = encode_folds(
            source_df,
            n_folds,
            ignore={ROW_ID, CONTENT_COLUMN},
            scope=scope,
            n_broadcasts=n_broadcasts,
        )
        encoded_df = encoding.rows.drop(
            *(set(rows.columns) - {ROW_ID, FOLD, LABEL, scope, *keep})
        )
        if linear_only:
            encoded_df = encoded_df.drop(CONTENT_COLUMN)
        if encoding.lookup.needs_shuffle:
            encoded_df = materialize(encoded_df, "encoded-rows")
        encoder = encoding.encoder
        lookup = encoding.lookup
        names = encoding.encoder.plan.names
        yield TrainingSet(
            encoded_df,
            lookup,
            names,
            encoding.features,
            encoding.fold_sizes,
            encoder,
            caches,
            many_trials,
        )


def _task_count(rows: DataFrame, n_rows: int) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, math.ceil(n_rows / MIN_TASK_ROWS)),
        math.ceil(n_rows / MAX_TASK_ROWS),
    )
