"""Encode a table's columns as a compact set of finite numeric features.

Missing numeric values are imputed with the column mean, and values far outside the training range
are clipped. Each categorical column, date weekday, date month and tag array is target-encoded as
one *effect*: the deviation of a level's mean label from the global mean, smoothed towards 0 for
rare levels and 0 for unseen ones. The feature count therefore does not grow with the data, and
the effects are kept in a lookup table that is joined to the rows.

With ``k`` folds there are ``k + 1`` *fits*: fit ``i`` holds out fold ``i``, and fit ``k`` uses
all folds. Each fit has its own means and effects, and a training row's effects also exclude its
own fold to prevent target leakage. All of them are derived from per-fold aggregates, so the
number of passes over the table does not depend on the number of folds.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from aerolag.functions.dates import strict_date_sql
from aerolag.functions.sql_text import double_array, double_literal, quoted
from aerolag.models.fold_statistics import (
    ColumnBounds,
    impute_and_clip_sql,
    compute_fold_statistics,
)
from aerolag.models.roles import ColumnRoles, infer_roles, numeric_feature_columns
from aerolag.operators.columns import require_columns, with_expressions
from aerolag.operators.lookup import (
    ROW_OVERHEAD_BYTES,
    get_broadcast_threshold,
    join_large_lookups,
    lookup_join,
)
from aerolag.operators.metrics import LABEL
from aerolag.operators.splitting import FOLD
from aerolag.runtime import run_concurrently, materialize

FIT_COLUMN = "_fit"
EFFECTS_SCHEMA = "feature int, level bigint, effect double"

# Smoothing strength: a level with this many rows gets half of its observed effect.
SMOOTHING_ROWS = 20

_NULL_LEVEL_SQL = "0L"


@dataclass(frozen=True)
class FeatureNames:
    """Names of the encoded feature columns available to a regressor."""

    numbers: Sequence[str]
    effects: Sequence[str] = ()

    @property
    def all(self) -> list[str]:
        return [*self.numbers, *self.effects]


@dataclass(frozen=True)
class FeaturePlan:
    """The features derived from a table. If ``scope`` names a column, levels are encoded separately per value."""

    roles: ColumnRoles
    scope: str | None = None

    @property
    def names(self) -> FeatureNames:
        n_effects = (
            len(self.roles.categories)
            + 2 * len(self.roles.dates)
            + len(self.roles.tags)
        )
        return FeatureNames(
            [f"_number_{index}" for index in range(len(self.roles.numbers))],
            [f"_effect_{index}" for index in range(n_effects)],
        )

    @property
    def tag_features(self) -> dict[str, int]:
        """Map each tag column to the index of its effect feature."""
        offset = len(self.names.effects) - len(self.roles.tags)
        return {
            name: feature for feature, name in enumerate(self.roles.tags, start=offset)
        }

    @property
    def by_column(self) -> dict[str, list[str]]:
        """Map each source column to the features derived from it."""
        roles, names = self.roles, iter(self.names.all)
        widths = dict.fromkeys([*roles.numbers, *roles.categories], 1) | dict.fromkeys(
            roles.dates, 2
        )
        return {
            column: list(islice(names, n))
            for column, n in (widths | dict.fromkeys(roles.tags, 1)).items()
        }

    def levels(
        self, df: DataFrame, tag_slots: Mapping[str, int]
    ) -> list[tuple[int, str]]:
        """Return (feature index, join key SQL) for each level of a row, with ``tag_slots`` levels per tag column."""
        values = [f"string({quoted(name)})" for name in self.roles.categories]
        for name in self.roles.dates:
            is_temporal = dict(df.dtypes)[name].startswith(("date", "timestamp"))
            date_sql = (
                quoted(name)
                if is_temporal
                else strict_date_sql(f"string({quoted(name)})")
            )
            values += [f"weekday({date_sql})", f"month({date_sql})"]
        levels = [
            (feature, self.key(feature, value)) for feature, value in enumerate(values)
        ]
        return levels + self.tag_levels(tag_slots)

    def tag_levels(self, tag_slots: Mapping[str, int]) -> list[tuple[int, str]]:
        """Return the subset of ``levels`` that comes from tag columns."""
        levels = []
        for name, feature in self.tag_features.items():
            for index in range(tag_slots[name]):
                tag = f"get({quoted(name)}, {index})"
                levels.append(
                    (
                        feature,
                        f"if({tag} IS NULL, {_NULL_LEVEL_SQL}, {self.key(feature, tag)})",
                    )
                )
        return levels

    def key(self, feature: int, value: str) -> str:
        """Return SQL for a level's join key: a 64-bit hash, so the effects table's size depends only on row count."""
        return f"xxhash64({feature}, {f'{quoted(self.scope)}, ' if self.scope else ''}{value})"


@dataclass(frozen=True)
class Encoder:
    """The feature encoding that a trained model applies to new rows. ``n_rows`` is the training row count."""

    plan: FeaturePlan
    limits: Sequence[ColumnBounds]
    level_counts: Sequence[int]
    n_rows: int
    effects: DataFrame

    def apply(
        self, df: DataFrame, max_tag_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Append the encoded features. Every tag contributes, regardless of array length and order.

        Passing each tag column's known maximum length as ``max_tag_counts`` saves a pass over the rows.
        """
        roles, names = self.plan.roles, self.plan.names
        require_columns(df, roles.columns, "The table to be scored")
        numeric_exprs = {
            name: impute_and_clip_sql(column, *map(double_literal, bounds))
            for name, column, bounds in zip(names.numbers, roles.numbers, self.limits)
        }
        return self._with_effects(
            with_expressions(df, numeric_exprs),
            self.plan.levels(df, self._tag_slots),
            max_tag_counts,
        )

    def apply_to_tags(
        self, df: DataFrame, max_tag_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Like ``apply``, but encode only the tag columns."""
        return self._with_effects(
            df, self.plan.tag_levels(self._tag_slots), max_tag_counts
        )

    @property
    def _tag_slots(self) -> dict[str, int]:
        """Positions looked up individually per tag column, so arrays near the training length need no shuffle."""
        return {
            name: max_length + 1 for name, max_length in self.plan.roles.tags.items()
        }

    def _with_effects(
        self,
        df: DataFrame,
        levels: Sequence[tuple[int, str]],
        max_tag_counts: Mapping[str, int] | None,
    ) -> DataFrame:
        """Append the effect features referenced by ``levels``. Other features are excluded from the broadcast."""
        required_features = {feature for feature, _ in levels}
        slots = self._tag_slots
        counts = (
            n if feature in required_features else math.inf
            for feature, n in enumerate(self.level_counts)
        )
        lookup = EffectLookup.of(
            levels, self.effects, [n * (ROW_OVERHEAD_BYTES + 16) for n in counts]
        )
        joined_df = lookup.join(df)
        effect_columns = lookup.found
        for name, feature in self.plan.tag_features.items():
            overflow_df = df.filter(f"array_size({quoted(name)}) > {slots[name]}")
            has_overflow = (
                max_tag_counts[name] > slots[name]
                if max_tag_counts
                else not overflow_df.isEmpty()
            )
            if has_overflow:
                overflow_sql = f"slice({quoted(name)}, {slots[name] + 1}, array_size({quoted(name)}))"
                joined_df = self._join_rest(
                    joined_df, overflow_df, feature, overflow_sql, f"_rest_{feature}"
                )
                effect_columns[feature].append(f"_rest_{feature}")
        effect_exprs = [
            " + ".join(f"coalesce({column}, 0)" for column in columns) + f" AS {name}"
            for name, columns in zip(self.plan.names.effects, effect_columns)
            if columns
        ]
        return joined_df.selectExpr(*map(quoted, df.columns), *effect_exprs)

    def _join_rest(
        self,
        df: DataFrame,
        overflow_df: DataFrame,
        feature: int,
        overflow_sql: str,
        output_col: str,
    ) -> DataFrame:
        """Join the summed effects of the tags in ``overflow_sql``, computed once per distinct array."""
        array_key = f"{self.plan.key(feature, overflow_sql)} AS _rest"
        level_keys = f"transform(array_compact({overflow_sql}), _tag -> {self.plan.key(feature, '_tag')}) AS levels"
        tags_df = (
            overflow_df.selectExpr(array_key, level_keys)
            .distinct()
            .selectExpr("_rest", "explode(levels) AS level")
        )
        effects_df = self.effects.filter(f"feature = {feature}").drop("feature")
        sums_df = (
            lookup_join(tags_df, effects_df, ["level"])
            .groupBy("_rest")
            .agg(F.sum("effect").alias(output_col))
        )
        return lookup_join(
            df.selectExpr("*", array_key),
            materialize(sums_df, "tag-effects"),
            ["_rest"],
        ).drop("_rest")

    def settings(self) -> dict:
        """Return the encoder's state, except for the effects table, as a JSON-serializable dict."""
        return asdict(self.plan) | {
            "limits": self.limits,
            "level_counts": self.level_counts,
            "n_rows": self.n_rows,
        }

    @classmethod
    def from_settings(cls, settings: dict, effects_df: DataFrame) -> Encoder:
        plan = FeaturePlan(ColumnRoles(**settings["roles"]), settings["scope"])
        bounds = [ColumnBounds(*values) for values in settings["limits"]]
        return cls(
            plan, bounds, settings["level_counts"], settings["n_rows"], effects_df
        )


@dataclass(frozen=True)
class PerFitFeatures:
    """The features whose values differ between fits.

    ``limits`` holds the per-fit bounds of each such numeric feature. ``effects`` lists the columns
    that sum to each effect feature, each of them an array indexed by fit.
    """

    limits: Mapping[str, Sequence[ColumnBounds]] = field(default_factory=dict)
    effects: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def sql(self) -> dict[str, str]:
        """SQL for each feature's value under the fit given by ``FIT_COLUMN``."""
        numeric_exprs = {
            name: impute_and_clip_sql(
                name,
                *(
                    f"{double_array(values)}[{FIT_COLUMN}]"
                    for values in zip(*bounds_by_fit)
                ),
            )
            for name, bounds_by_fit in self.limits.items()
        }
        return numeric_exprs | {
            name: " + ".join(
                f"coalesce(get({column}, {FIT_COLUMN}), 0)" for column in columns
            )
            for name, columns in self.effects.items()
        }


@dataclass(frozen=True)
class FoldEncoding:
    """Training rows and their per-fit feature definitions. ``lookup.join_small`` adds the remaining effects."""

    rows: DataFrame
    features: PerFitFeatures
    fold_sizes: Sequence[int]
    encoder: Encoder
    lookup: EffectLookup


def encode_folds(
    df: DataFrame,
    n_folds: int,
    ignore: Collection[str],
    scope: str | None = None,
    n_broadcasts: int = 1,
) -> FoldEncoding:
    """Compute the encodings for all fits at once. ``df`` must have ``label`` and ``fold`` columns.

    ``n_broadcasts`` copies of the broadcast effects must fit within the broadcast threshold together.
    """
    ignore = {*ignore, LABEL, FOLD, scope}
    roles, (label_stats, *numeric_stats) = run_concurrently(
        df.sparkSession,
        lambda: infer_roles(df, ignore),
        lambda: compute_fold_statistics(
            df, [LABEL, *numeric_feature_columns(df, ignore)], n_folds
        ),
    )
    plan = FeaturePlan(roles, scope)

    # A column with no missing values or outliers is identical in every fit, so it needs no per-fit bounds.
    numeric_exprs, bounds_by_fit = {}, {}
    for column, name, stats in zip(roles.numbers, plan.names.numbers, numeric_stats):
        numeric_exprs[name] = f"CAST({quoted(column)} AS DOUBLE)"
        if stats.counts == label_stats.counts and stats.is_within_all_limits:
            numeric_exprs[name] = f"coalesce({numeric_exprs[name]}, 0)"
        else:
            bounds_by_fit[name] = stats.limits_by_fit

    levels = plan.levels(df, roles.tags)
    effects_df = materialize(
        _compute_effects_by_fit(
            df, levels, [bounds.mean for bounds in label_stats.limits_by_fit]
        ),
        "effects",
    )
    row_counts, level_counts = count_effects(
        effects_df, len(plan.names.effects), n_folds
    )
    sizes = [
        n_broadcasts * n * (ROW_OVERHEAD_BYTES + 48 + 8 * n_folds) for n in row_counts
    ]
    lookup = EffectLookup.of(levels, effects_df, sizes, also_on=[FOLD])
    joined_df = lookup.join_large(with_expressions(df, numeric_exprs))
    features = PerFitFeatures(
        bounds_by_fit, dict(zip(plan.names.effects, lookup.found))
    )

    final_effects_df = effects_df.filter(f"{FOLD} = {n_folds}").selectExpr(
        "feature", "level", f"effect[{n_folds}] AS effect"
    )
    final_bounds = [stats.limits_by_fit[-1] for stats in numeric_stats]
    encoder = Encoder(
        plan, final_bounds, level_counts, sum(label_stats.counts), final_effects_df
    )
    return FoldEncoding(joined_df, features, label_stats.counts, encoder, lookup)


def aggregate_by_level(
    df: DataFrame, levels: Sequence[tuple[int, str]], *group_cols: str
) -> DataFrame:
    """Return the row count ``n`` and label sum ``total``, grouped by ``feature``, ``level`` and ``group_cols``."""
    keys = ", ".join(
        f"struct({feature} AS feature, {key} AS level)"
        for feature, key in levels or [(0, _NULL_LEVEL_SQL)]
    )
    return (
        df.selectExpr(*group_cols, LABEL, f"inline(array({keys}))")
        .filter(f"level != {_NULL_LEVEL_SQL}")
        .groupBy("feature", "level", *group_cols)
        .agg(count("*").cast("double").alias("n"), F.sum(LABEL).alias("total"))
    )


def smoothed_effect_sql(n: str, total: str, prior: float) -> str:
    """Return SQL for a level's smoothed effect from its row count and label sum. ``prior`` is the global mean."""
    return f"({total} - ({n}) * {double_literal(prior)}) / ({n} + {SMOOTHING_ROWS})"


def _compute_effects_by_fit(
    df: DataFrame, levels: Sequence[tuple[int, str]], priors: Sequence[float]
) -> DataFrame:
    """Return an array of effects, indexed by fit, per level and fold. An extra last fold represents new rows."""
    folds = range(len(priors) - 1)
    per_fold_df = aggregate_by_level(df, levels, FOLD)
    # Pivot the per-fold aggregates into one row per level. Each fold that contains the level then
    # gets a copy of that row with its own aggregates set to zero.
    agg_names = ("n", "total")
    pivot_keys = [(name, fold) for name in agg_names for fold in folds]
    pivot_exprs = [
        expr(f"sum(if({FOLD} = {fold}, {name}, 0)) AS {name}_{fold}")
        for name, fold in pivot_keys
    ]
    is_used = f"array({', '.join(f'n_{fold} > 0' for fold in folds)}, true)"
    out_of_fold_exprs = [
        f"if({FOLD} = {fold}, 0, coalesce({name}_{fold}, 0)) AS {name}_{fold}"
        for name, fold in pivot_keys
    ]

    def effect_sql(fit: int) -> str:
        n, total = (
            " + ".join(f"{name}_{fold}" for fold in folds if fold != fit)
            for name in agg_names
        )
        return smoothed_effect_sql(n, total, priors[fit])

    return (
        per_fold_df.groupBy("feature", "level")
        .agg(*pivot_exprs)
        .selectExpr("*", f"posexplode({is_used}) AS ({FOLD}, is_used)")
        .filter("is_used")
        .selectExpr("feature", "level", FOLD, *out_of_fold_exprs)
        .selectExpr(
            "feature",
            "level",
            FOLD,
            f"array({', '.join(map(effect_sql, range(len(priors))))}) AS effect",
        )
    )


def count_effects(
    effects_df: DataFrame, n_features: int, n_folds: int
) -> tuple[list[int], list[int]]:
    """Return each feature's row count in the effects table and its number of distinct levels."""
    row_counts = [0] * n_features
    level_counts = [0] * n_features
    counts_df = effects_df.groupBy("feature").agg(
        count("*"), expr(f"count_if({FOLD} = {n_folds})")
    )
    for feature, n_rows, n_levels in counts_df.collect():
        row_counts[feature], level_counts[feature] = n_rows, n_levels
    return row_counts, level_counts


@dataclass(frozen=True)
class EffectLookup:
    """Joins each level's effect, using broadcast joins for the ``broadcast`` features and shuffle joins for the rest.

    The shuffle joins run first, while the rows are still narrow. The rows can be materialized between the two steps.
    """

    levels: Sequence[tuple[int, str]]
    effects: DataFrame
    n_features: int
    broadcast: Sequence[int]
    also_on: Sequence[str]

    @classmethod
    def of(
        cls,
        levels: Sequence[tuple[int, str]],
        effects_df: DataFrame,
        sizes: Sequence[int],
        also_on: Sequence[str] = (),
    ) -> EffectLookup:
        """Build a lookup in which the smallest features (``sizes`` in bytes) share a broadcast up to the threshold."""
        broadcast = []
        remaining_bytes = get_broadcast_threshold(effects_df.sparkSession)
        for size, feature in sorted(zip(sizes, range(len(sizes)))):
            remaining_bytes -= size
            if remaining_bytes >= 0:
                broadcast.append(feature)
        return cls(levels, effects_df, len(sizes), broadcast, also_on)

    @property
    def needs_shuffle(self) -> bool:
        return len(self.broadcast) < self.n_features

    @property
    def found(self) -> list[list[str]]:
        """Names of the effect columns that the two join steps add, per feature."""
        return [
            [
                f"_found_{index}"
                for index, (level_feature, _) in enumerate(self.levels)
                if level_feature == feature
            ]
            for feature in range(self.n_features)
        ]

    def join(self, df: DataFrame) -> DataFrame:
        return self.join_small(self.join_large(df))

    def join_large(self, df: DataFrame) -> DataFrame:
        """Join the effects that need a shuffle, and add the join keys for the broadcast ones."""
        keyed_df = with_expressions(
            df, {f"_level_{index}": key for index, (_, key) in enumerate(self.levels)}
        )
        lookups = [
            self._level_table(self.effects.filter(f"feature = {feature}"), index)
            for index, (feature, _) in enumerate(self.levels)
            if feature not in self.broadcast
        ]
        return join_large_lookups(keyed_df, lookups).drop(
            *(keys[0] for _, keys in lookups)
        )

    def join_small(self, keyed_df: DataFrame) -> DataFrame:
        """Replace the join keys left by ``join_large`` with their effects, preserving partitioning and row order.

        Every pass over a large dataset repeats these joins, so composite keys are hashed into a single
        numeric key, which Spark looks up faster.
        """
        broadcast_df = self.effects.filter(col("feature").isin(self.broadcast))
        keys = {
            index: f"_level_{index}"
            for index, (feature, _) in enumerate(self.levels)
            if feature in self.broadcast
        }
        joined_df = with_expressions(
            keyed_df, {key: self._as_one(key) for key in keys.values()}
        )
        for index, key in keys.items():
            lookup_df = broadcast_df.selectExpr(
                f"{self._as_one('level')} AS {key}", f"effect AS _found_{index}"
            )
            joined_df = lookup_join(joined_df, lookup_df, [key], small=True)
        return joined_df.drop(*keys.values())

    def _as_one(self, level_key: str) -> str:
        """Return SQL that combines a level key and the integer ``also_on`` columns into a single join key."""
        return (
            f"xxhash64({level_key}, {', '.join(f'bigint({name})' for name in self.also_on)})"
            if self.also_on
            else level_key
        )

    def _level_table(
        self, effects_df: DataFrame, index: int
    ) -> tuple[DataFrame, list[str]]:
        """Return the lookup table for the level at ``index`` and its join keys, with the level key first."""
        key = f"_level_{index}"
        lookup_df = effects_df.selectExpr(
            f"level AS {key}", *self.also_on, f"effect AS _found_{index}"
        )
        return lookup_df, [key, *self.also_on]
