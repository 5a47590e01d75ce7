import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolag.operators.ordering import (
    SLICE,
    OrderedGroups,
    top_n_per_group,
    with_row_number,
)
from aerolag.operators.skew import TASK_ROWS
from aerolag.runtime import create_local_dataframe

N_ROWS = 6_000


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Generate skewed events: a third of the rows share a key and day, and another third have a null key."""
    rng = random.Random(1)

    def pick_key_and_day(row_id: int) -> tuple:
        day = rng.choice([None, *range(5)])
        return [
            ("hot", 2),
            (None, day),
            (rng.choice(["hot", *"abcdefghijklmnopqrstuvwxyz"]), day),
        ][row_id % 3]

    rows = [
        (row_id, *pick_key_and_day(row_id), rng.choice([None, 1.0, -2.5, 40.0]))
        for row_id in range(N_ROWS)
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture
def table(spark, events):
    return create_local_dataframe(
        spark, events, "row_id long, key string, day int, value double"
    ).repartition(5)


def sort_events(events: list[tuple]) -> list[tuple]:
    return sorted(events, key=lambda row: (row[2] is None, row[2] or 0, row[0]))


@pytest.mark.parametrize("is_sliced", [False, True])
def test_window_functions_match_python_reference(request, events, table, is_sliced):
    if is_sliced:
        request.getfixturevalue("as_if_huge")
    expected = {}
    last_value = {}
    prior_values = defaultdict(list)
    for row_id, key, day, value in sort_events(events):
        expected[row_id] = (
            last_value.get(key),
            len(prior_values[key, day]) + 1,
            sum(filter(None, prior_values[key, day])),
        )
        last_value[key] = value
        prior_values[key, day].append(value)

    groups = OrderedGroups.fit(table, ["key"], ["day", "row_id"])
    lagged_df = groups.previous(groups.sliced(table), "value", "before")
    result_df = groups.running(lagged_df, "place", {"total": "value"}, within=["day"])

    assert bool(groups.cuts) == is_sliced
    assert {
        row.row_id: (row.before, row.place, row.total) for row in result_df.collect()
    } == expected


def test_skewed_group_is_split_into_small_slices(table, as_if_huge):
    sliced_df = OrderedGroups.fit(table, ["key"], ["day", "row_id"]).sliced(table)
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < N_ROWS / 12
    )


def test_global_row_number_avoids_single_partition(events, table, as_if_huge, capsys):
    numbered_df = with_row_number(table, [], ["day", "row_id"])
    expected = {
        row[0]: position for position, row in enumerate(sort_events(events), start=1)
    }
    assert dict(numbered_df.select("row_id", "position").collect()) == expected
    numbered_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_top_n_applies_partial_limit_before_shuffle(events, table, capsys):
    top_df = top_n_per_group(table, ["key"], ["row_id"], 2, "place")
    hot_ids = sorted(row_id for row_id, key, _, _ in events if key == "hot")
    assert dict(top_df.filter("key = 'hot'").select("place", "row_id").collect()) == {
        1: hot_ids[0],
        2: hot_ids[1],
    }
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("is_sliced", [False, True])
def test_window_partition_count_scales_with_row_count(
    request, table, configure, capsys, is_sliced
):
    def apply_windows():
        groups = OrderedGroups.fit(table, ["key"], ["day", "row_id"])
        lagged_df = groups.previous(groups.sliced(table), "value", "before")
        return groups.running(
            lagged_df, "place", {"total": "before"}, within=["day"]
        ).drop(SLICE)

    expected = set(apply_windows().collect())
    if is_sliced:
        request.getfixturevalue("as_if_huge")
    configure(TASK_ROWS, N_ROWS // 60)
    result_df = apply_windows()
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert (
        result_df.rdd.getNumPartitions() >= 60 and set(result_df.collect()) == expected
    )
