"""Compute the Gram matrices of all cross-validation fits in one pass that sends each row to Python once.

Each row is sent with its raw numeric values and per-fit effects. Imputation, square roots and interactions
are computed in the task, and products of terms that are identical across fits are summed only once per fold.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from aerolag.models.encoding import FeatureNames, PerFitFeatures
from aerolag.models.least_squares import collect_gram_dict, merge_grams
from aerolag.operators.metrics import LABEL
from aerolag.operators.splitting import FOLD

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_grams_by_fit(
    df: DataFrame,
    names: FeatureNames,
    features: PerFitFeatures,
    n_fits: int,
    time_ordered: bool = False,
) -> Mapping[tuple[int, bool], np.ndarray]:
    """Return the Gram matrices of the intercept, ``crossed`` terms and label, keyed by ``(fit, is_holdout)``.

    Fit ``i`` holds out fold ``i`` or, if the folds are ``time_ordered``, all folds after it.
    """
    holdout_mask = (
        ~np.tri(n_fits, dtype=bool) if time_ordered else np.eye(n_fits, dtype=bool)
    )
    n_numeric = len(names.numbers)
    n_effects = len(names.effects)
    has_bounds = np.array([name in features.limits for name in names.numbers], bool)
    bounds = np.array(
        [features.limits[name] for name in names.numbers if name in features.limits],
        float,
    )
    low, mean, high = bounds.reshape(-1, n_fits, 3).T
    effect_columns = [list(features.effects[name]) for name in names.effects]
    varies_by_fit = np.concatenate(
        ([False], *[has_bounds, np.ones(n_effects, bool)] * 2, [False])
    )
    shared_idx = np.flatnonzero(~varies_by_fit)
    per_fit_idx = np.flatnonzero(varies_by_fit)
    term_order = np.argsort(np.concatenate((shared_idx, per_fit_idx)))

    def compute_partition_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shared_grams = np.zeros((n_fits, len(shared_idx), len(shared_idx)))
        fit_blocks = np.zeros((n_fits, 2, len(per_fit_idx), len(varies_by_fit)))
        for batch in filter(len, batches):
            n, folds = len(batch), batch[FOLD].to_numpy()
            numeric = (
                batch["numbers"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(n, n_numeric)
            )
            effects = np.zeros((n_fits, n, n_effects))
            for index, columns in enumerate(effect_columns):
                effects[:, :, index] = (
                    sum(batch[name].flatten().to_numpy() for name in columns)
                    .reshape(n, -1)
                    .T
                )
            shared_terms = np.column_stack(
                (
                    np.ones(n),
                    _build_crossed_terms(numeric[:, ~has_bounds], np.empty((n, 0))),
                    batch[LABEL],
                )
            )
            for fit in range(n_fits):
                imputed = np.where(
                    np.isnan(numeric[:, has_bounds]), mean[fit], numeric[:, has_bounds]
                )
                fit_terms = _build_crossed_terms(
                    imputed.clip(low[fit], high[fit]), effects[fit]
                )
                is_holdout = holdout_mask[fit][folds]
                fold_terms = shared_terms[folds == fit]
                shared_holdout = shared_terms[is_holdout]
                fit_holdout = fit_terms[is_holdout]
                fit_terms[is_holdout] = 0
                shared_grams[fit] += fold_terms.T @ fold_terms
                fit_blocks[fit, 0] += np.hstack(
                    (fit_terms.T @ shared_terms, fit_terms.T @ fit_terms)
                )
                fit_blocks[fit, 1] += np.hstack(
                    (fit_holdout.T @ shared_holdout, fit_holdout.T @ fit_holdout)
                )
        for fit in range(n_fits):
            for split, fold_mask in enumerate((~holdout_mask[fit], holdout_mask[fit])):
                shared_block = shared_grams[fold_mask].sum(axis=0)
                gram = np.block(
                    [
                        [shared_block, fit_blocks[fit, split, :, : len(shared_idx)].T],
                        [fit_blocks[fit, split]],
                    ]
                )
                flat_gram = gram[np.ix_(term_order, term_order)].ravel()
                yield pa.record_batch({"key": [2 * fit + split], "gram": [flat_gram]})

    projected_df = df.selectExpr(
        FOLD,
        f"double({LABEL}) AS {LABEL}",
        f"CAST(array({', '.join(names.numbers)}) AS array<double>) AS numbers",
        *(
            f"coalesce({name}, array_repeat(0D, {n_fits})) AS {name}"
            for columns in effect_columns
            for name in columns
        ),
    )
    grams_by_key = collect_gram_dict(
        merge_grams(
            projected_df.mapInArrow(
                compute_partition_grams, "key long, gram array<double>"
            )
        )
    )
    grams_by_fit = {
        (key // 2, bool(key % 2)): gram for key, gram in grams_by_key.items()
    }
    return defaultdict(lambda: np.zeros((len(varies_by_fit),) * 2), grams_by_fit)


def _build_crossed_terms(numeric: np.ndarray, effects: np.ndarray) -> np.ndarray:
    """Compute the NumPy equivalent of the SQL terms in the ``crossed`` feature step."""
    return np.hstack(
        (
            numeric,
            effects,
            np.sqrt(numeric.clip(0)),
            effects * effects.sum(axis=1, keepdims=True),
        )
    )
