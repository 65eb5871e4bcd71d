"""Test that skew-aware operators split hot keys and return the same results as their standard equivalents."""

from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotline.operators import skew
from lotline.operators.ordering import (
    BLOCK_COLUMN,
    OrderedGroups,
    following,
    previous,
    sort_and_number,
    total,
    sum_preceding,
)
from lotline.operators.quantiles import exact_quantiles
from tests.plain_rules import group_rows
from tests.support import assert_same_rows, frame, collect_rows


@pytest.fixture
def rows(strained_spark):
    """Return skewed data: key 0 has a third of the rows and a long run of nulls, and some keys have only one row."""
    rng = Random(0)
    data = [
        {
            "key": 0 if step % 3 == 0 else rng.randrange(1, 150),
            "step": step,
            "value": None if 100 < step < 400 else rng.choice([None, *range(5)]),
        }
        for step in range(600)
    ]
    return frame(strained_spark, "key bigint, step int, value bigint", data)


def test_hot_key_is_split_across_blocks(rows):
    groups = OrderedGroups.of(rows, ["key"], ["step"])
    block_sizes = [
        row["count"]
        for row in groups.hot.where("key = 0").groupBy(BLOCK_COLUMN).count().collect()
    ]
    assert sum(block_sizes) == 200 and max(block_sizes) < 100
    assert groups.ordinary.groupBy("key").count().agg(F.max("count")).first()[0] <= 3


@pytest.mark.parametrize("most_hot_keys", [1, skew.MAX_HOT_KEYS])
def test_running_columns_match_window_functions(rows, monkeypatch, most_hot_keys):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", most_hot_keys)
    value, step = F.col("value"), F.col("step")
    groups = OrderedGroups.of(
        rows.union(rows.where(step < 50)), ["key"], ["step"]
    ).with_running(
        previous=previous(value),
        following=following(step),
        before=sum_preceding(value),
        total=total(step),
    )
    window = Window.partitionBy("key").orderBy(step)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "previous": F.last(value, ignorenulls=True).over(preceding_window),
        "following": F.lead(step).over(window),
        "before": F.zeroifnull(F.sum(value).over(preceding_window)),
        "total": F.sum(step).over(Window.partitionBy("key")),
    }
    assert_same_rows(groups.rows(), collect_rows(rows.withColumns(expected_columns)))


def test_neighbors_cross_bucket_boundaries(rows):
    neighbor_window = Window.partitionBy("key").orderBy("step").rowsBetween(-4, 4)
    expected = collect_rows(
        rows.withColumn("neighbors", F.collect_list("step").over(neighbor_window))
    )
    assert_same_rows(
        OrderedGroups.of(rows, ["key"], ["step"]).rows_with_neighbors("step", 4),
        expected,
    )


def test_row_numbers_are_consecutive_across_partitions(rows):
    numbered_df = sort_and_number(rows.repartition(5), ["step"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [(row.step, row.position) for row in numbered_df.collect()] == [
        (step, step + 1) for step in range(600)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(strained_spark, rows, how):
    lookup_df = frame(
        strained_spark,
        "value int, name string",
        [{"value": n, "name": str(n)} for n in (None, 0, 2, 9)],
    )
    assert_same_rows(
        skew.join_lookup(rows, lookup_df, ["value"], how),
        collect_rows(rows.join(lookup_df, "value", how)),
    )


@pytest.mark.parametrize(("limit", "shuffles"), [(3, False), (2, True)])
def test_lookup_is_fully_broadcast_only_within_row_limit(
    strained_spark, rows, monkeypatch, capsys, limit, shuffles
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", limit)
    lookup_df = strained_spark.range(3).toDF("key")
    joined_df = skew.join_small_lookup(rows, lookup_df, ["key"])
    joined_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == shuffles
    assert_same_rows(joined_df, collect_rows(rows.join(lookup_df, "key")))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(strained_spark, rows, how):
    right_df = strained_spark.range(40).select((F.col("id") % 20).alias("key"), "id")
    joined_df = skew.join_salted(
        rows, right_df, skew.HotKeys.find(rows, ["key"]), F.col("step"), how
    )
    assert_same_rows(joined_df, collect_rows(rows.join(right_df, "key", how)))


@pytest.mark.parametrize(
    ("most_bytes", "most_passed"), [(skew.MAX_FILTER_BYTES, 400), (64, 6000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, most_bytes, most_passed
):
    monkeypatch.setattr(skew, "MAX_FILTER_BYTES", most_bytes)
    df = spark.range(10_000).select(F.col("id").cast("int"))
    matched_ids = {
        row.id
        for row in df.where(skew.build_bloom_filter(spark.range(0, 900, 3))).collect()
    }
    assert matched_ids >= set(range(0, 900, 3)) and len(matched_ids) < most_passed


def test_exact_quantiles_match_numpy(strained_spark):
    rng = Random(0)
    data = [
        {
            "key": int(rng.paretovariate(0.6)),
            "amount": Decimal(rng.randrange(300)) / 100,
        }
        for _ in range(900)
    ]
    probabilities = {
        "least": 0,
        "tenth": 0.1,
        "median": 0.5,
        "upper": 0.875,
        "greatest": 1,
    }
    result = exact_quantiles(
        frame(strained_spark, "key bigint, amount decimal(18,2)", data),
        ["key"],
        **probabilities,
    )
    expected = [
        {"key": key, "listings": len(group)}
        | {
            name: float(np.quantile([float(row["amount"]) for row in group], p))
            for name, p in probabilities.items()
        }
        for key, group in group_rows(data, lambda row: row["key"]).items()
    ]
    assert_same_rows(
        result.withColumns(
            {name: F.col(name).cast("double") for name in probabilities}
        ),
        expected,
    )
