import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loadloom.operators import ordering, profiling, quantiles
from loadloom.operators.hot_keys import (
    HOT_KEY_ROWS_SETTING,
    HotKeySplit,
    count_pieces,
    join_lookup,
)
from loadloom.operators.ordering import OrderedRows
from loadloom.plans import features, series
from loadloom.session import create_small_dataframe
from tests.support import assert_same_rows, get_executed_plan, count_file_scans

SCHEMA = "region string, meter int, day int, id int, amount int, value double"


def make_skewed_rows() -> list[tuple]:
    """Generate rows with a hot null key, tied or null days, and slices with only null values."""
    rng = random.Random(3)
    keys = [(None, 1)] * 12 + [("north", 1)] * 6 + [("north", None), ("south", 2)]
    rows = []
    for row_id in range(1500):
        day = rng.choice([None, *range(10)])
        value = None if day in (3, 4, 5, 9) or rng.random() < 0.3 else float(row_id)
        rows.append((*rng.choice(keys), day, row_id, rng.randrange(-5, 9), value))
    return rows


def compute_expected_sequentially(rows: list[tuple], n_keys: int) -> dict[int, tuple]:
    def get_key(row):
        return str(row[:n_keys])

    expected = {}
    ordered = sorted(
        rows, key=lambda row: (get_key(row), -1 if row[2] is None else row[2], row[3])
    )
    for _, group in groupby(ordered, get_key):
        _, _, _, ids, amounts, values = zip(*group, strict=True)
        for i, (row_id, running_sum) in enumerate(
            zip(ids, accumulate(amounts), strict=True)
        ):
            lags = [values[i - lag] if lag <= i else None for lag in (1, 120)]
            sides = (values[:i][::-1], values[i + 1 :])
            nearest = [
                next((value for value in side if value is not None), None)
                for side in sides
            ]
            expected[row_id] = (
                i + 1,
                len(ids),
                running_sum,
                sum(amounts),
                *lags,
                *nearest,
            )
    return expected


@pytest.mark.parametrize("keys", [[], ["region"], ["region", "meter"]])
def test_sliced_windows_match_sequential_reference(spark, hot_keys, keys):
    rows = make_skewed_rows()
    ordered = OrderedRows.of(
        create_small_dataframe(spark, rows, SCHEMA), keys, ["day", "id"]
    )
    assert ordered.is_cut is not None
    result_df = (
        ordered.position("seq", size="size")
        .running_sum(col("amount"), "running", total="total")
        .lags("value", {"previous": 1, "slices_ago": 120})
        .nearest(col("value"), before="before", after="after")
        .rows
    )
    assert {
        row.id: tuple(row[6:]) for row in result_df.collect()
    } == compute_expected_sequentially(rows, len(keys))


def test_hot_key_slices_have_bounded_size(spark, hot_keys):
    df = spark.range(60_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 997).alias("key"), "id"
    )
    slice_counts_df = (
        OrderedRows.of(df, ["key"], ["id"]).frame.groupBy("key", "_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 60_000 / 16


def test_slicing_scales_to_large_cluster_parallelism(spark, hot_keys, monkeypatch):
    monkeypatch.setattr("loadloom.operators.ordering.count_pieces", lambda _: 2**15)
    ordered = OrderedRows.of(spark.range(500_000), [], ["id"])
    assert ordered.frame.agg(F.max("_slice")).first()[0] > 2**14
    assert ordered.position("seq").rows.filter("seq <> id + 1").isEmpty()


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    plan = get_executed_plan(
        OrderedRows.of(
            create_small_dataframe(spark, make_skewed_rows(), SCHEMA), ["meter"], ["id"]
        )
        .position("seq")
        .rows
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        series.lag_features,
        series.fill_interpolate,
        series.fill_forward,
        series.fill_backward,
        features.periodic_amplitude,
        features.behavioral_features,
    ],
)
def test_hot_key_slicing_scans_readings_once_after_sampling(
    spark, data_root, monkeypatch, job
):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "25")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    samples, materialize = [], ordering.materialize
    monkeypatch.setattr(
        ordering, "materialize", lambda df: samples.append(df) or materialize(df)
    )
    result_df = job(session, str(data_root / "sf0.001"))
    assert "BroadcastHashJoin" in get_executed_plan(result_df)
    assert (len(samples), count_file_scans(result_df)) == (1, 1)


def test_hot_key_split_uses_row_count_threshold(spark, hot_keys):
    df = create_small_dataframe(spark, [(1,)] * 26 + [(2,)] * 25, "key int")
    split = HotKeySplit.of(df, "key")
    assert (split.hot.count(), split.ordinary.count()) == (26, 25)
    assert HotKeySplit.of(split.ordinary, "key").hot is None


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_lookup_join_matches_plain_join_at_any_broadcast_threshold(
    spark, how, max_broadcast_bytes
):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 11 > 0, col("id") % 400)
    df = spark.range(3000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(0, 500, 7).select(
        col("id").alias("key"), (col("id") * 2).alias("found")
    )
    joined_df = join_lookup(
        df, lookup_df, ["key"], how, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_bracketed_quantiles_are_exact(spark, hot_keys):
    rng = np.random.default_rng(0)
    columns = {
        "smooth": rng.lognormal(size=20_002),
        "tied": rng.integers(3, size=20_002).astype(float),
        "gapped": np.repeat([0.0, 100.0], 10_001) + rng.random(20_002),
        "sparse": np.where(rng.random(20_002) < 0.001, rng.random(20_002), np.nan),
    }
    rows = np.column_stack([*columns.values(), np.full(20_002, np.inf)]).tolist()
    df = create_small_dataframe(
        spark,
        rows,
        "smooth double, tied double, gapped double, sparse double, void double",
    )
    probabilities = [0.75, 0.0, 0.25, 0.251, 0.5, 1.0]
    actual = quantiles.compute_column_quantiles(df, df.columns, probabilities)
    assert actual.keys() == columns.keys()
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name], np.nanquantile(values, probabilities), rtol=1e-12
        )


def test_daily_quantiles_coalesce_partitions_to_limit_sketch_count(spark):
    readings_df = spark.range(20_000, numPartitions=500).selectExpr(
        "timestamp_ntz'2024-01-01 00:00:00' AS read_at", "double(id) AS power_kw"
    )
    daily_df = profiling.estimate_daily_quantiles(readings_df)
    assert f"Coalesce {count_pieces(spark)}" in get_executed_plan(daily_df)
    assert daily_df.first().q50 == pytest.approx(10_000, abs=21)
