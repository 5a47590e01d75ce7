"""Exact-size samples, holdout sets and folds that are independent of input partitioning.

Random assignment orders rows by a seeded hash of their id. Instead of sorting the table, a few
counting passes find the hash values at the split boundaries. The assignment is then a plain column
expression, so it requires no shuffle and is deterministic across task retries.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    substring,
    when,
    xxhash64,
)

from aerolag.functions.sql_text import quoted, text_literal
from aerolag.operators.columns import ROW_ID
from aerolag.operators.lookup import lookup_join
from aerolag.operators.ordering import flag_first_n_rows, with_row_number
from aerolag.runtime import materialize

SPLIT = "split_name"
FOLD = "fold"
TRAIN = "train"
HOLDOUT = "holdout"
OUT_OF_FOLD = "oof"

_DIGITS_PER_PASS = 3
_FULL_KEY_LENGTH = 64
_MAX_COLLECTED_KEYS = 20_000
_WORD_BITS = 64
_BLOCK_WORDS = 64


@dataclass(frozen=True)
class Sample:
    """An exact-size sample. The ``drawn`` predicate is true for ``n_drawn`` of the table's ``n_rows`` rows."""

    drawn: Column
    n_rows: int
    n_drawn: int


@dataclass(frozen=True)
class Split:
    """A train/holdout split. ``rows`` holds the full input with an added ``split_name`` column."""

    rows: DataFrame
    n_train: int
    n_holdout: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col(SPLIT) == TRAIN).drop(SPLIT)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(col(SPLIT) == HOLDOUT).drop(SPLIT, FOLD)


def exact_sample(df: DataFrame, fraction: float, seed: int) -> Sample:
    """Sample exactly ``round(fraction * n)`` rows without replacement."""
    exact_fraction = _to_exact_fraction(fraction)
    key = _random_key("sample", seed)
    sizes, boundaries = _find_split_boundaries(
        df, key, lambda n: [round(exact_fraction * n), n - round(exact_fraction * n)]
    )
    return Sample(key <= boundaries[0], sum(sizes), sizes[0])


def random_split(
    df: DataFrame,
    holdout_fraction: float,
    n_folds: int,
    seed: int,
    tiebreaker: str | None = None,
) -> Split:
    """Hold out exactly ``ceil(holdout_fraction * n)`` rows and assign the rest to evenly sized folds.

    ``tiebreaker`` names a non-negative integer column that distinguishes rows with the same id. These rows
    are adjacent in the random order, so they get the same assignment unless a boundary falls between them.
    """
    exact_fraction = _to_exact_fraction(holdout_fraction)

    def compute_split_sizes(n: int) -> list[int]:
        n_holdout = math.ceil(exact_fraction * n)
        return [n_holdout, *_even_sizes(n - n_holdout, n_folds)]

    key = _random_key("split", seed, tiebreaker)
    sizes, boundaries = _find_split_boundaries(df, key, compute_split_sizes)
    split_columns = {
        SPLIT: _case_by_boundaries(boundaries[:1], [f"'{HOLDOUT}'", f"'{TRAIN}'"]),
        FOLD: _case_by_boundaries(boundaries, ["NULL", *range(n_folds)]),
    }
    return Split(
        df.withColumn("_key", key).withColumns(split_columns).drop("_key"),
        sum(sizes[1:]),
        sizes[0],
    )


def assign_folds(
    df: DataFrame, n_folds: int, seed: int, tiebreaker: str | None = None
) -> DataFrame:
    """Add a random ``fold`` column. Fold sizes differ by at most one, provided that keys are unique."""
    key = _random_key("fold", seed, tiebreaker)
    _, boundaries = _find_split_boundaries(df, key, lambda n: _even_sizes(n, n_folds))
    return (
        df.withColumn("_key", key)
        .withColumn(FOLD, _case_by_boundaries(boundaries, range(n_folds)))
        .drop("_key")
    )


def assign_approx_folds(df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a random ``fold`` column without scanning the table. Fold sizes may be uneven."""
    return df.withColumn(
        FOLD, expr(f"CAST(pmod(xxhash64({seed}, {ROW_ID}), {n_folds}) AS INT)")
    )


def ordered_split(
    df: DataFrame,
    order_by: Sequence[str],
    train_fraction: float,
    ties: Sequence[str] = (),
    numbered: bool = True,
) -> Split:
    """Assign the first ``floor(train_fraction * n)`` rows by ``order_by`` to the training set.

    If ``numbered`` is true, also add a ``position`` column, which requires a global sort.
    """
    n_rows = df.count()
    n_train = math.floor(_to_exact_fraction(train_fraction) * n_rows)
    if numbered:
        rows = with_row_number(df, [], order_by, ties=ties, n_rows=n_rows)
        is_train = col("position") <= n_train
    else:
        rows = flag_first_n_rows(df, order_by, n_train, SPLIT, ties=ties, n_rows=n_rows)
        is_train = col(SPLIT)
    return Split(
        rows.withColumn(SPLIT, when(is_train, TRAIN).otherwise(HOLDOUT)),
        n_train,
        n_rows - n_train,
    )


def stratified_split(
    df: DataFrame, stratum: str, holdout_fraction: float, seed: int
) -> Split:
    """Hold out exactly ``ceil(holdout_fraction * n)`` rows, allocated proportionally to strata up to rounding.

    Uses systematic sampling: rows are ordered by stratum, randomly within each, and selected at regular
    intervals from a seeded offset. ``df`` is materialized once. Only its keys are sorted, and each row is
    then assigned through a bitmap lookup.
    """
    indexed_df = materialize(
        df.withColumn("_serial", monotonically_increasing_id()), "strata"
    )
    n_rows = indexed_df.count()
    n_holdout = math.ceil(_to_exact_fraction(holdout_fraction) * n_rows)
    modulus = max(n_rows, 1)
    sort_keys = {
        "_stratum": xxhash64(quoted(stratum)),
        "_random": xxhash64(lit(seed), *map(quoted, df.columns)),
    }
    keys_df = materialize(
        indexed_df.withColumns(sort_keys).select("_serial", *sort_keys), "strata-keys"
    )
    ranked = with_row_number(
        keys_df, [], list(sort_keys), "_position", n_rows=n_rows, ties=["_serial"]
    )
    offset = random.Random(seed).randrange(modulus)
    is_holdout = expr(
        f"(CAST(_position AS DECIMAL(18)) * {n_holdout} + {offset}) % {modulus} < {n_holdout}"
    )
    return Split(
        _assign_holdout(indexed_df, ranked.filter(is_holdout)).drop("_serial"),
        n_rows - n_holdout,
        n_holdout,
    )


def _assign_holdout(rows: DataFrame, holdout_keys: DataFrame) -> DataFrame:
    """Add ``split_name`` by looking up each row's ``_serial`` in a blocked bitmap built from ``holdout_keys``."""
    block = expr(f"_serial div {_WORD_BITS * _BLOCK_WORDS} AS _block")
    word_index = f"int(_serial div {_WORD_BITS} % {_BLOCK_WORDS})"
    bit_mask = f"shiftleft(1L, int(_serial % {_WORD_BITS}))"
    words = holdout_keys.groupBy(block, expr(f"{word_index} AS word")).agg(
        expr(f"bit_or({bit_mask}) AS bits")
    )
    blocks = words.groupBy("_block").agg(
        expr("map_from_entries(collect_list(struct(word, bits))) AS words")
    )
    dense_words = f"transform(sequence(0, {_BLOCK_WORDS - 1}), word -> coalesce(try_element_at(words, word), 0L))"
    bitmap = materialize(
        blocks.selectExpr("_block", f"{dense_words} AS _words"), "holdout-bits"
    )
    split_name = when(
        expr(f"(_words[{word_index}] & {bit_mask}) != 0"), HOLDOUT
    ).otherwise(TRAIN)
    return (
        lookup_join(rows.select("*", block), bitmap, ["_block"])
        .withColumn(SPLIT, split_name)
        .drop("_block", "_words")
    )


def random_split_by_group(
    df: DataFrame,
    group: str,
    holdout_fraction: float,
    seed: int,
    tiebreaker: str | None = None,
) -> DataFrame:
    """Hold out ``ceil(holdout_fraction * m)`` of each group's ``m`` rows. Adds ``n_train`` and ``split_name``.

    Only the random keys are ranked. Each row is then compared with the last training key of its group.
    """
    train_fraction = 1 - _to_exact_fraction(holdout_fraction)
    key = _random_key("split", seed, tiebreaker)
    n_train = expr(
        f"CAST(count(*) AS DECIMAL(20)) * {train_fraction.numerator} DIV {train_fraction.denominator} AS n_train"
    )
    keys = df.select(quoted(group), key.alias("_key"))
    sizes = keys.groupBy(quoted(group)).agg(n_train)
    ranked = lookup_join(
        with_row_number(keys, [group], ["_key"], "_position"),
        sizes,
        [group],
        match_nulls=True,
    )
    boundaries = ranked.filter("_position = greatest(n_train, 1)")
    boundaries = boundaries.selectExpr(
        quoted(group), "n_train", "if(n_train = 0, '', _key) AS _last_key"
    )
    joined = lookup_join(
        df, materialize(boundaries, "group-splits"), [group], match_nulls=True
    )
    return joined.withColumn(
        SPLIT, when(key <= col("_last_key"), TRAIN).otherwise(HOLDOUT)
    ).drop("_last_key")


def _to_exact_fraction(value: float) -> Fraction:
    """Convert to a ``Fraction`` to avoid floating-point error, which would make ``ceil(0.07 * 100)`` equal 8."""
    if not 0 <= value <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {value}")
    return Fraction(value).limit_denominator(10**9)


def _even_sizes(n: int, n_folds: int) -> list[int]:
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, not {n_folds}")
    return [n // n_folds + (fold < n % n_folds) for fold in range(n_folds)]


def _random_key(salt: str, seed: int, tiebreaker: str | None = None) -> Column:
    """Build a fixed-length hexadecimal sort key. Different salts produce independent orderings."""
    key = f"md5(concat({text_literal(f'{salt}:{seed}:')}, {ROW_ID}))"
    if tiebreaker:
        key = f"concat({key}, lpad(hex(coalesce(CAST({quoted(tiebreaker)} AS BIGINT), -1)), 16, '0'))"
    return expr(key)


def _case_by_boundaries(boundaries: Sequence[str], values: Sequence) -> Column:
    cases = " ".join(
        f"WHEN _key <= '{boundary}' THEN {value}"
        for boundary, value in zip(boundaries, values)
    )
    return expr(f"CASE {cases} ELSE {values[-1]} END")


@dataclass(frozen=True)
class _PrefixBucket:
    """A bucket of ``n_rows`` keys starting with ``prefix``. ``rank`` is the target key's rank within it."""

    prefix: str
    rank: int
    n_rows: int

    def narrowed(self, counts: Sequence[tuple[str, int]]) -> _PrefixBucket:
        """Return the sub-bucket containing the target key, given counts of longer prefixes sorted by prefix."""
        rank = self.rank
        for prefix, n_rows in counts:
            if prefix.startswith(self.prefix):
                if rank <= n_rows:
                    return _PrefixBucket(prefix, rank, n_rows)
                rank -= n_rows
        raise RuntimeError("The table changed while it was being split")


def _find_split_boundaries(
    df: DataFrame, key: Column, sizes_fn: Callable[[int], list[int]]
) -> tuple[list[int], list[str]]:
    """Return the split sizes in key order and the inclusive upper bound of every split but the last.

    Uses radix selection: each pass counts keys by three more leading digits, within the buckets that
    contain a boundary. This shrinks a bucket by a factor of 4,096, so two passes handle millions of rows
    and four handle trillions. The table is hashed only twice because the few candidate keys needed by
    later passes are materialized.
    """
    keys = df.select(key.alias("key"))

    def count_by_prefix(
        candidates: DataFrame, prefix_length: int
    ) -> list[tuple[str, int]]:
        return sorted(
            map(
                tuple,
                candidates.groupBy(substring("key", 1, prefix_length))
                .count()
                .collect(),
            )
        )

    prefix_length = _DIGITS_PER_PASS
    counts = count_by_prefix(keys, prefix_length)
    n_rows = sum(n for _, n in counts)
    sizes = sizes_fn(n_rows)
    ranks = list(accumulate(sizes[:-1]))
    buckets = {
        rank: _PrefixBucket("", rank, n_rows).narrowed(counts) for rank in ranks if rank
    }
    while buckets and prefix_length < _FULL_KEY_LENGTH:
        candidates = keys.filter(
            substring("key", 1, prefix_length).isin(
                [b.prefix for b in buckets.values()]
            )
        )
        can_collect = (
            sum(bucket.n_rows for bucket in buckets.values()) <= _MAX_COLLECTED_KEYS
        )
        if not can_collect and prefix_length == _DIGITS_PER_PASS:
            keys = candidates = materialize(candidates, "boundary-keys")
        prefix_length = (
            _FULL_KEY_LENGTH if can_collect else prefix_length + _DIGITS_PER_PASS
        )
        counts = count_by_prefix(candidates, prefix_length)
        buckets = {rank: bucket.narrowed(counts) for rank, bucket in buckets.items()}
    return sizes, [buckets[rank].prefix if rank else "" for rank in ranks]
