import pytest
from pyspark.sql.functions import col, input_file_name

from aerolag.operators.skew import TASK_ROWS
from aerolag.plans.ingestion import FLIGHT_FEED
from aerolag.plans.merging import (
    HISTORY_FEATURES,
    MERGE_KEYS,
    history_table,
    upsert_delivery,
    initialize_history,
)
from aerolag.plans.merging_sql import MERGED_HISTORY
from aerolag.runtime import create_local_dataframe, materialize
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.tables import FLIGHTS
from tests.comparison import assert_matches_sql

SCHEMA = "key int, value string"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def list_data_files(table_dir) -> set:
    return set(table_dir.glob("part=*/*.parquet"))


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"], "key % 2")
    table.upsert(create_local_dataframe(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    even_files = set(tmp_path.glob("table/part=0/*.parquet"))
    table.upsert(create_local_dataframe(spark, [(3, "changed"), (5, "new")], SCHEMA))
    assert sorted(table.read().collect()) == [
        (1, "a"),
        (2, "b"),
        (3, "changed"),
        (5, "new"),
    ]
    assert even_files < list_data_files(tmp_path / "table")
    assert not list(tmp_path.glob("table-staging/*"))


def test_interrupted_upsert_is_recovered_by_next_upsert(spark, table, monkeypatch):
    def corrupt_partition_and_fail(self, staged):
        partial_writer = create_local_dataframe(
            spark, [(3, "changed", 1)], f"{SCHEMA}, part int"
        ).write.partitionBy("part")
        partial_writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(KeyedTable, "_publish", corrupt_partition_and_fail)
        table.upsert(create_local_dataframe(spark, [(3, "changed")], SCHEMA))
    table.upsert(create_local_dataframe(spark, [(5, "later")], SCHEMA))
    assert sorted(table.read().collect()) == [
        (1, "a"),
        (2, "b"),
        (3, "changed"),
        (5, "later"),
    ]


def test_out_of_order_upserts_match_full_rebuild_and_are_idempotent(
    spark, hostile_dir, tmp_path
):
    table = history_table(spark, str(tmp_path))
    delivery_df = materialize(FLIGHT_FEED.accepted(spark, hostile_dir), "delivery")
    initialize_history(table, FLIGHTS.load(spark, hostile_dir))
    for batch in (2, 0, 1):
        upsert_delivery(
            table, delivery_df.filter(col("row_id") % 3 == batch), "flight_lines"
        )
    assert_matches_sql(
        table.read().select(
            *MERGE_KEYS, "tail_number", "flightdate", *HISTORY_FEATURES
        ),
        MERGED_HISTORY,
        hostile_dir,
    )

    files_before = list_data_files(tmp_path / "aircraft_history")
    initialize_history(table, FLIGHTS.load(spark, hostile_dir))
    upsert_delivery(table, delivery_df, "flight_lines")
    assert list_data_files(tmp_path / "aircraft_history") == files_before


def test_upsert_does_not_rewrite_earlier_month_partitions(spark, small_dir, tmp_path):
    table = history_table(spark, str(tmp_path))
    initialize_history(table, FLIGHTS.load(spark, small_dir))
    earlier_files = set(tmp_path.glob("aircraft_history/part=20230*/*.parquet"))
    upsert_delivery(table, FLIGHT_FEED.accepted(spark, small_dir), "new")
    assert earlier_files and earlier_files < list_data_files(
        tmp_path / "aircraft_history"
    )


def test_large_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure(TASK_ROWS, 100)
    table = KeyedTable(spark, f"{tmp_path}/large", "id long", ["id"], "int(id < 10)")
    table.create(spark.range(2_000))
    rows_per_file = [
        row["count"]
        for row in table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 2_000 and max(rows_per_file) < 600
