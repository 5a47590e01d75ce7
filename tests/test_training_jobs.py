"""Test the output rows and holdout accuracy of the model training jobs."""

import json
import math
import random
from itertools import count

import numpy as np
import pandas as pd
import pytest
from aerolag.plans import study
from aerolag.plans.flights_sql import CLIPPED_DELAY, NORMALIZED_FLIGHTS
from aerolag.plans.ingestion_sql import ACCEPTED_FLIGHTS
from aerolag.plans.preparation_sql import (
    PREPARED_DELIVERY,
    PREPARED_HUB_SAMPLE,
    PREPARED_NETWORK,
)
from aerolag.plans.study_sql import split_complete_rows
from tests.comparison import assert_same_rows, read_csv_folder, run_sql

LABELLED_FLIGHTS_SQL = f"""
SELECT row_id, {CLIPPED_DELAY} AS label FROM ({NORMALIZED_FLIGHTS}) WHERE arr_delay IS NOT NULL
ORDER BY flightdate NULLS LAST, row_id
"""


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def query_expected_df(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def mse(labels, predictions) -> float:
    return float(np.mean((np.asarray(labels) - np.asarray(predictions)) ** 2))


def assert_column_values_match(
    actual: pd.DataFrame, expected: pd.DataFrame, *columns: str
) -> None:
    assert_same_rows(
        actual[list(columns)].values.tolist(), expected[list(columns)].values.tolist()
    )


def assert_balanced_folds(folds: pd.Series) -> None:
    fold_sizes = folds.value_counts()
    assert (
        sorted(fold_sizes.index) == list(range(10))
        and fold_sizes.max() - fold_sizes.min() <= 1
    )


def test_both_experiments_beat_mean_baseline_on_shared_split(spark, medium_dir):
    metrics = to_pandas(study.compare_experiments(spark, medium_dir)).set_index(
        "experiment"
    )
    split_pdf = query_expected_df(split_complete_rows(PREPARED_HUB_SAMPLE), medium_dir)
    y_train = split_pdf.arr_delay[~split_pdf.is_holdout]
    y_holdout = split_pdf.arr_delay[split_pdf.is_holdout]
    assert (
        metrics[["n_train", "n_holdout"]].values.tolist()
        == [[len(y_train), len(y_holdout)]] * 3
    )
    assert metrics.mse["mean"] == pytest.approx(mse(y_holdout, y_train.mean()))
    assert metrics.r2.tolist() == pytest.approx(
        (1 - metrics.mse / y_holdout.var(ddof=0)).tolist()
    )
    assert (
        max(metrics.mse["blend"], metrics.mse["composite"]) < 0.7 * metrics.mse["mean"]
    )


def test_end_to_end_study_predictions_match_written_output(spark, medium_dir, tmp_path):
    predictions = to_pandas(
        study.delay_study_end_to_end(spark, medium_dir, str(tmp_path))
    )
    expected = query_expected_df(
        f"FROM ({split_complete_rows(PREPARED_DELIVERY)}) WHERE is_holdout", medium_dir
    )
    assert_column_values_match(predictions, expected, *predictions.columns[:-1])
    assert_column_values_match(
        read_csv_folder(tmp_path / "answers"),
        predictions,
        "row_id",
        "flight_order",
        "predicted_arr_delay",
    )
    assert read_csv_folder(tmp_path / "actual_vs_predicted").n_flights.sum() == len(
        predictions
    )
    expected_tail_numbers = set(predictions.nsmallest(4, "row_id").tail_number)
    assert (
        set(read_csv_folder(tmp_path / "aircraft_series").tail_number)
        == expected_tail_numbers
    )
    assert len(read_csv_folder(tmp_path / "top_features")) == 5
    assert all(
        entry in (tmp_path / "run.log").read_text()
        for entry in ("holdout R2", "holdout RMSLE", "oof RMSLE")
    )
