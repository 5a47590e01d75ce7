import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from aerolag.operators.one_hot import Vocabulary
from aerolag.plans.encoding import one_hot_encode
from aerolag.plans.flights import ONE_HOT_COLUMNS
from aerolag.plans.preparation import (
    WHOLE_NETWORK,
    prepare_features_all_airports,
    run_preparation,
)
from aerolag.runtime import create_local_dataframe
from tests.comparison import read_csv_folder
from tests.datasets import EDGE_CASE_STRINGS, write_tables

VALUES = [*EDGE_CASE_STRINGS, "a", "A", "a_1", "a 1", "x" * 500, None]


@pytest.fixture
def table(spark):
    return create_local_dataframe(
        spark, list(enumerate(VALUES)), "row_id long, kind string"
    )


@pytest.fixture
def vocabulary(table, tmp_path):
    return Vocabulary.fit(table, ["kind"], f"{tmp_path}/vocabulary")


def test_each_category_gets_one_column_with_valid_unique_name(table, vocabulary):
    wide_df = vocabulary.widen(table)
    categories = sorted(VALUES[:-1])
    assert all(
        re.fullmatch("kind_[A-Za-z0-9_]{1,50}", name) for name in wide_df.columns[1:]
    )
    assert len({name.lower() for name in wide_df.columns[1:]}) == len(categories)
    for row_id, *indicators in wide_df.collect():
        assert indicators == [category == VALUES[row_id] for category in categories]


def test_loaded_vocabulary_encodes_new_rows(spark, vocabulary, tmp_path):
    loaded = Vocabulary.load(spark, ["kind"], f"{tmp_path}/vocabulary")
    encoded = loaded.with_positions(
        create_local_dataframe(spark, [("",), ("new",), (None,)], "kind string")
    )
    assert encoded.drop("width").collect() == [
        ("", [0], 0),
        ("new", [], 1),
        (None, [], 0),
    ]
    assert loaded.width == vocabulary.width


def test_column_names_are_stable_across_vocabularies(spark, vocabulary, tmp_path):
    new_df = create_local_dataframe(
        spark, [("0 first",), ("JFK",), ("a_1",), ("",)], "kind string"
    )
    old_names, new_names = (
        dict(fitted.table.select("category", "safe_name").collect())
        for fitted in (
            vocabulary,
            Vocabulary.fit(new_df, ["kind"], f"{tmp_path}/later"),
        )
    )
    assert (new_names["a_1"], new_names[""], new_names["JFK"]) == (
        old_names["a_1"],
        old_names[""],
        "kind_JFK",
    )


def test_high_cardinality_input_gets_one_boolean_column_per_category(spark, tmp_path):
    flights = [
        {"row_id": n} | dict.fromkeys(ONE_HOT_COLUMNS, f"v{n}") for n in range(2_000)
    ]
    data_dir = write_tables(tmp_path / "in", flights=flights)
    assert (
        prepare_features_all_airports(spark, data_dir, f"{tmp_path}/all").count()
        == 2_000
    )
    inputs = f"{data_dir}/flights.parquet", f"{data_dir}/weather.parquet"
    run_preparation(spark, *inputs, f"{tmp_path}/csv", WHOLE_NETWORK)
    for wide_pdf in (
        pd.read_parquet(tmp_path / "all/prepared_wide"),
        read_csv_folder(tmp_path / "csv/prepared_csv"),
    ):
        assert wide_pdf.select_dtypes(bool).sum().tolist() == [1] * 6_000


def test_written_wide_table_matches_returned_positions(spark, hostile_dir, tmp_path):
    positions = dict(
        one_hot_encode(spark, hostile_dir, str(tmp_path))
        .select("row_id", "positions")
        .collect()
    )
    wide_df = spark.read.parquet(f"{tmp_path}/encoded")
    indicator_columns = [name for name, dtype in wide_df.dtypes if dtype == "boolean"]
    assert (
        "airline" not in wide_df.columns
        and wide_df.columns[-len(indicator_columns) :] == indicator_columns
    )
    for row_id, *values in wide_df.select("row_id", *indicator_columns).collect():
        assert [index for index, value in enumerate(values) if value] == positions[
            row_id
        ]


def test_parquet_statistics_are_disabled_only_for_indicator_columns(
    table, vocabulary, tmp_path
):
    stored = vocabulary.store_wide(table.coalesce(1), f"{tmp_path}/wide")
    assert sorted(stored.collect()) == sorted(vocabulary.widen(table).collect())
    (file,) = (tmp_path / "wide").glob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert [
        column["path_in_schema"] for column in columns if column["is_stats_set"]
    ] == ["row_id"]


def test_categories_with_colliding_hashes_get_separate_columns(spark, tmp_path):
    hashed_df = (
        spark.range(300_000)
        .selectExpr("md5(string(id)) AS kind")
        .selectExpr("kind", "hash(kind) AS hashed")
    )
    colliding_values = sorted(
        hashed_df.groupBy("hashed")
        .agg({"kind": "collect_list"})
        .toDF("_", "k")
        .where("size(k) = 2")
        .first()
        .k
    )
    df = create_local_dataframe(
        spark, enumerate(colliding_values), "row_id long, kind string"
    )
    wide_df = Vocabulary.fit(df, ["kind"], f"{tmp_path}/vocabulary").widen(df)
    assert sorted(wide_df.collect()) == [(0, True, False), (1, False, True)]
