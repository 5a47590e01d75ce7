"""Exact, skew-resistant window functions over groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here an oversized group is instead
range-partitioned into slices along its sort order. The window runs within each slice, and the state
that carries over a slice boundary (the last value, a count, a sum) is pre-aggregated into a table
with one row per slice and broadcast back. The rows are shuffled once either way, and when no group
is oversized the plan is that of a plain window.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    row_number,
    when,
)

from aerolag.functions.sql_text import quoted
from aerolag.operators.lookup import lookup_join
from aerolag.operators.skew import SAMPLES_PER_SLICE, sample_slices, compute_task_count
from aerolag.runtime import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by ``keys`` and ascending by ``order`` (nulls last), with slice boundaries in ``cuts``.

    Call ``sliced`` once, then ``previous`` and ``running`` any number of times, and drop ``SLICE`` at
    the end. Filters and broadcast joins can be applied in between without causing another shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Row]
    n_tasks: int | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
    ) -> OrderedGroups:
        """Choose slice boundaries from a bounded sample. Passing a known ``n_rows`` avoids a count."""
        n_rows = df.count() if n_rows is None else n_rows
        sample = sorted(sample_slices(df, _place(keys, order_by), n_rows))
        boundaries = []
        for _, sort_keys in groupby(sample, key=lambda sort_key: sort_key.group_hash):
            boundaries += list(sort_keys)[
                SAMPLES_PER_SLICE : -SAMPLES_PER_SLICE // 2 : SAMPLES_PER_SLICE
            ]
        return cls(
            tuple(keys),
            tuple(order_by),
            tuple(boundaries),
            compute_task_count(df.sparkSession, n_rows),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, which is non-decreasing in a group's sort order and 0 for groups that are not split.

        A large table is repartitioned according to its size, and the windows reuse that shuffle.
        """
        sliced_df = self._with_slice(df)
        partition_cols = [*self.keys, SLICE] if self.cuts else self.keys
        return (
            sliced_df.repartition(self.n_tasks, *map(quoted, partition_cols))
            if self.n_tasks and partition_cols
            else sliced_df
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        sort_key, boundaries = self._place_and_cuts(df)
        # Binary search for the number of boundaries at or before the row, unrolled so that codegen applies.
        search_df = df.withColumns(
            {"_place": sort_key, "_cuts": boundaries, SLICE: lit(0)}
        )
        for step in (2**bit for bit in reversed(range(len(self.cuts).bit_length()))):
            next_slice_sql = f"if(get(_cuts, {SLICE} + {step - 1}) <= _place, {SLICE} + {step}, {SLICE})"
            search_df = search_df.withColumn(SLICE, expr(next_slice_sql))
        return search_df.drop("_place", "_cuts")

    def _place_and_cuts(self, df: DataFrame) -> tuple[Column, Column]:
        """Return the row's sort key (null unless its group is split) and the boundaries as an array of that type."""
        sort_key = when(self._is_cut(), _place(self.keys, self.order))
        sort_key_type = df.select(sort_key).dtypes[0][1]
        boundaries_json = json.dumps(
            [boundary.asDict() for boundary in self.cuts], default=str
        )
        return sort_key.cast(sort_key_type), from_json(
            lit(boundaries_json), f"array<{sort_key_type}>"
        )

    def previous(
        self, sliced_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Set ``output_col`` to ``input_col`` lagged by one row within the group; null on the group's first row."""
        window = self._window()
        lagged = lag(quoted(input_col)).over(window)
        if not self.cuts:
            return sliced_df.withColumn(output_col, lagged)
        last_value = max_by(quoted(input_col), _place(self.keys, self.order)).alias(
            "_last"
        )
        carryover_df = (
            self._per_slice(sliced_df, self.keys, [last_value])
            .withColumn("_carried", lag("_last").over(_slice_summary_window(self.keys)))
            .drop("_last")
        )
        windowed_df = sliced_df.withColumns(
            {"_opens_slice": row_number().over(window) == 1, output_col: lagged}
        )
        previous_value = when(col("_opens_slice"), col("_carried")).otherwise(
            col(quoted(output_col))
        )
        joined_df = _join_carryover(windowed_df, carryover_df, self.keys)
        return joined_df.withColumn(output_col, previous_value).drop(
            "_opens_slice", "_carried"
        )

    def running(
        self,
        sliced_df: DataFrame,
        position_col: str,
        sums: Mapping[str, str] | None = None,
        *,
        within: Sequence[str] = (),
        ties: Sequence[str] = (),
    ) -> DataFrame:
        """Add a 1-based row number as ``position_col``, and running sums that exclude the current row.

        ``sums`` maps output columns to input columns. The row number and the sums reset for each value
        of ``within``, which must be a prefix of the sort columns. ``ties`` lists tie-breaker columns.
        """
        sums = sums or {}
        window = self._window(within, ties)
        window_exprs = {position_col: row_number().over(window).cast("bigint")}
        for output_col, input_col in sums.items():
            window_exprs[output_col] = coalesce(
                _sum_preceding(input_col, window), lit(0)
            )
        windowed_df = sliced_df.withColumns(window_exprs)
        if not self.cuts:
            return windowed_df

        group_cols = [*self.keys, *within]
        if not group_cols and not sums:
            return windowed_df.withColumn(
                position_col,
                col(quoted(position_col)) + self._rows_before_slice(sliced_df),
            )
        carryover_cols = {
            output_col: f"_carried_{index}"
            for index, output_col in enumerate(window_exprs)
        }
        totals = [count("*").alias(carryover_cols[position_col])]
        totals += [
            F.sum(quoted(input_col)).alias(carryover_cols[output_col])
            for output_col, input_col in sums.items()
        ]
        carryover_df = (
            self._per_slice(sliced_df, group_cols, totals)
            .withColumns(
                {
                    name: _sum_preceding(name, _slice_summary_window(group_cols))
                    for name in carryover_cols.values()
                }
            )
            .filter(isnotnull(carryover_cols[position_col]))
        )
        adjusted_exprs = {
            output_col: expr(f"{quoted(output_col)} + coalesce({name}, 0)")
            for output_col, name in carryover_cols.items()
        }
        return (
            _join_carryover(windowed_df, carryover_df, group_cols)
            .withColumns(adjusted_exprs)
            .drop(*carryover_cols.values())
        )

    def _window(
        self, within: Sequence[str] = (), ties: Sequence[str] = ()
    ) -> WindowSpec:
        sort_exprs = ascending(
            [name for name in (*self.order, *ties) if name not in within]
        )
        return Window.partitionBy(*map(quoted, (*self.keys, SLICE, *within))).orderBy(
            *sort_exprs
        )

    def _rows_before_slice(self, sliced_df: DataFrame) -> Column:
        """Look up each slice's row offset in an array literal, avoiding a join when the table is a single group."""
        return expr(
            f"array({', '.join(f'{n}L' for n in self._slice_starts(sliced_df))})[{SLICE}]"
        )

    def _slice_starts(self, sliced_df: DataFrame) -> list[int]:
        slice_sizes = dict(sliced_df.groupBy(SLICE).count().collect())
        return list(
            accumulate(
                (slice_sizes.get(index, 0) for index in range(len(self.cuts))),
                initial=0,
            )
        )

    def _is_cut(self) -> Column:
        hashes = ", ".join(
            f"{group_hash}L"
            for group_hash in sorted({boundary.group_hash for boundary in self.cuts})
        )
        return expr(f"{_group_hash(self.keys)} IN ({hashes})")

    def _per_slice(
        self,
        sliced_df: DataFrame,
        group_cols: Sequence[str],
        aggregates: Sequence[Column],
    ) -> DataFrame:
        return (
            sliced_df.filter(self._is_cut())
            .groupBy(*map(quoted, group_cols), SLICE)
            .agg(*aggregates)
        )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "position",
    *,
    ties: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table if ``keys`` is empty."""
    groups = OrderedGroups.fit(df, keys, order_by, n_rows)
    return groups.running(groups.sliced(df), output_col, ties=ties).drop(SLICE)


def flag_first_n_rows(
    df: DataFrame,
    order_by: Sequence[str],
    n: int,
    output_col: str,
    *,
    ties: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Flag the table's first ``n`` rows in sort order. Only the slice containing the cutoff is shuffled."""
    groups = OrderedGroups.fit(df, [], order_by, n_rows)

    def flag_by_row_number(slice_df: DataFrame, limit: int) -> DataFrame:
        is_within_limit = row_number().over(groups._window(ties=ties)) <= limit
        return (
            slice_df.withColumn(SLICE, lit(0))
            .withColumn(output_col, is_within_limit)
            .drop(SLICE)
        )

    if not groups.cuts:
        return flag_by_row_number(df, n)
    slice_offsets = groups._slice_starts(groups._with_slice(df))
    cutoff_slice = bisect_right(slice_offsets, n) - 1
    sort_key, boundaries = groups._place_and_cuts(df)
    slice_flag = when(sort_key < get(boundaries, cutoff_slice - 1), True).when(
        sort_key >= get(boundaries, cutoff_slice), False
    )
    other_slices_df = df.withColumn(output_col, slice_flag).filter(
        isnotnull(quoted(output_col))
    )
    return other_slices_df.unionByName(
        flag_by_row_number(
            df.filter(isnull(slice_flag)), n - slice_offsets[cutoff_slice]
        )
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Spark pushes the limit down to each input partition before the shuffle, so a large group
    shuffles only ``n`` rows per partition.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*ascending(order_by))
    return df.withColumn(output_col, row_number().over(window)).filter(
        col(output_col) <= n
    )


def ascending(names: Sequence[str]) -> list[Column]:
    """Return sort expressions in the library's standard order: ascending with nulls last."""
    return [asc_nulls_last(quoted(name)) for name in names]


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"


def _place(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a sort key struct (group hash, then sort columns) that orders identically in Spark and Python."""
    fields = [f"{_group_hash(keys)} AS group_hash"]
    for index, name in enumerate(order_by):
        fields += [
            f"{quoted(name)} IS NULL AS missing_{index}",
            f"{quoted(name)} AS value_{index}",
        ]
    return expr(f"struct({', '.join(fields)})")


def _sum_preceding(input_col: str, window: WindowSpec) -> Column:
    return F.sum(quoted(input_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice_summary_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over per-slice summaries, which has at most ``MAX_SLICES`` rows per group."""
    return Window.partitionBy(*map(quoted, group_cols)).orderBy(SLICE)


def _join_carryover(
    df: DataFrame, carryover_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Broadcast-join ``carryover_df``, materializing it so that downstream plans do not repeat its scan.

    It is safe to broadcast: there are few slice boundaries and at most two rows per boundary.
    """
    return lookup_join(
        df,
        materialize(carryover_df, "carries"),
        [*group_cols, SLICE],
        match_nulls=True,
        small=True,
    )
