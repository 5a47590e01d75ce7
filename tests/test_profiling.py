import math

import numpy as np
import pandas as pd
import pytest

from aerolag.errors import InputError
from aerolag.operators.columns import drop_incomplete, numeric_columns
from aerolag.operators.correlation import correlation_matrix
from aerolag.operators.imputation import FillValues
from aerolag.operators.profiling import exact_profile
from aerolag.plans import cleaning, quality
from aerolag.plans.weather import ROUTE_WEATHER_MEASURES
from aerolag.plans.weather_sql import FLIGHTS_WITH_WEATHER
from aerolag.runtime import create_local_dataframe
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("is_distributed", [False, True])
def test_exact_profile_matches_pandas_for_continuous_and_discrete_columns(
    request, spark, is_distributed
):
    if is_distributed:
        request.getfixturevalue("as_if_huge")
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(1e6, 1, 4_001),
            "lumpy": rng.choice([0, 0, 0, 1, np.nan], 4_001),
        }
    )
    df = create_local_dataframe(
        spark, pdf.itertuples(index=False), "smooth double, lumpy double"
    )
    for row in exact_profile(df, ["smooth", "lumpy"]).collect():
        assert list(row[1:]) == pytest.approx(
            pdf[row.column_name].describe().tolist(), rel=1e-9
        )


def test_exact_profile_handles_single_value_and_all_missing_columns(spark):
    df = create_local_dataframe(
        spark, [(7, math.nan), (None, None)], "one int, none double"
    )
    assert exact_profile(df, ["one", "none"]).collect() == [
        ("one", 1, 7, None, *[7] * 5),
        ("none", 0, *[None] * 7),
    ]


def test_fill_values_preserve_fractional_medians_after_save_and_load(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(1, None), (2, math.nan), (None, None)], "whole int, none double"
    )
    FillValues.exact_medians(df, ["whole", "none"]).save(spark, f"{tmp_path}/medians")
    imputed_df = FillValues.load(spark, f"{tmp_path}/medians").apply(
        df, count_as="n_filled"
    )
    assert imputed_df.collect() == [(1, None, 0), (2, None, 0), (1.5, None, 1)]


def test_correlations_use_pairwise_deletion_and_handle_constant_columns(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, None, 0.1),
        (3.0, 5.0, 0.1),
        (4.0, 4.0, None),
        (math.nan, 9.0, 0.1),
    ]
    df = create_local_dataframe(
        spark, rows, "a double, b double, flat double"
    ).repartition(3)
    matrix = {
        (row.col_a, row.col_b): row[2:]
        for row in correlation_matrix(df, df.columns).collect()
    }
    assert len(matrix) == 9
    assert (
        matrix["a", "b"]
        == matrix["b", "a"]
        == (3, pytest.approx(np.corrcoef([1, 3, 4], [2, 5, 4])[0, 1]))
    )
    assert matrix["a", "a"] == (4, 1.0)
    assert matrix["a", "flat"] == (3, None)


def test_numeric_columns_applies_column_limit_before_type_filter(spark):
    df = create_local_dataframe(
        spark, [], "row_id long, a string, b int, c boolean, d date, e double"
    )
    assert numeric_columns(df, among_first=4) == ["b"]


def test_drop_incomplete_handles_special_characters_in_column_names(spark):
    df = create_local_dataframe(
        spark,
        [(1.0, ""), (math.nan, "x"), (1.0, None)],
        "`Air Inc.` double, `a b` string",
    )
    assert drop_incomplete(df).collect() == [(1.0, "")]


def test_cleaning_preserves_unknown_columns_and_is_idempotent(spark, small_dir):
    flights_df = spark.read.parquet(f"{small_dir}/flights.parquet").selectExpr(
        "*", "1 AS gate", "0.5D AS LATITUDE"
    )
    cleaned_df = cleaning.clean(flights_df)
    assert cleaned_df.columns[-2:] == ["aircraft_age", "gate"]
    assert_same_rows(cleaning.clean(cleaned_df).collect(), cleaned_df.collect())


def assert_approx_quantile(
    values: pd.Series, estimate: float, probability: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + 0.001) * values.count() + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * values.count() - 1


def test_approx_profile_stays_within_rank_error_bound(spark, medium_dir):
    flights_pdf = pd.read_parquet(f"{medium_dir}/flights.parquet")
    profile = quality.approx_profile_flights(spark, medium_dir).collect()
    assert len(profile) == 10
    for row in profile:
        values = flights_pdf[row.column_name]
        exact_stats = values.agg(["count", "mean", "std", "min", "max"]).tolist()
        assert [
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ] == pytest.approx(exact_stats)
        for estimate, probability in zip(
            (row.q25, row.q50, row.q75), (0.25, 0.5, 0.75)
        ):
            assert_approx_quantile(values, estimate, probability)


def test_approx_median_imputation_fills_only_missing_values(spark, medium_dir):
    enriched_pdf = run_sql(FLIGHTS_WITH_WEATHER, medium_dir).to_pandas()
    imputed_pdf = (
        cleaning.approx_impute_medians(spark, medium_dir).toArrow().to_pandas()
    )
    assert (
        imputed_pdf.n_filled.sum()
        == enriched_pdf[list(ROUTE_WEATHER_MEASURES)].isna().sum().sum()
    )
    for name in ROUTE_WEATHER_MEASURES:
        count_diff = (
            imputed_pdf[name]
            .value_counts()
            .sub(enriched_pdf[name].value_counts(), fill_value=0)
        )
        assert count_diff[count_diff != 0].tolist() == [enriched_pdf[name].isna().sum()]
        assert_approx_quantile(enriched_pdf[name], count_diff.idxmax(), 0.5)


def test_approx_distinct_counts_are_within_tolerance_and_include_empty_strings(
    spark, hostile_dir
):
    flights_pdf = pd.read_parquet(f"{hostile_dir}/flights.parquet")
    counts = quality.approx_category_counts(spark, hostile_dir).collect()
    assert [row.column_name for row in counts] == list(quality.CATEGORY_CANDIDATES)
    for name, n_values, estimate in counts:
        assert (n_values, estimate) == (
            flights_pdf[name].count(),
            pytest.approx(flights_pdf[name].nunique(), rel=0.02),
        )


def test_strict_date_check_raises_only_on_invalid_dates(spark, small_dir, empty_dir):
    assert quality.check_dates(spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(InputError, match="invalid date"):
        quality.check_dates(spark, small_dir, strict=True)
