"""Test that core operators stay correct and keep partitions balanced under heavy key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, spark_partition_id

from tests.compare import assert_same_rows
from tillbook.operators.joins import (
    collect_literals,
    fits_broadcast,
    label_join,
    lookup_join,
)
from tillbook.operators.ranking import forward_fill, with_running_totals, top_k
from tillbook.sources.scratch import materialize

ROWS = 60_000


def create_skewed_df(session, num_rows=ROWS):
    """Create a DataFrame in which two thirds of the rows have key 0."""
    return session.range(0, num_rows, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, id % 1000, 0) AS key", "pmod(hash(id), 50) AS amount"
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_native_window(spread_spark, by):
    df = create_skewed_df(spread_spark, 6_000)
    order_by = [desc("amount"), "id"]
    window = Window.partitionBy(*by)
    expected_df = df.select(
        "id",
        F.sum("amount").over(window.orderBy(*order_by)),
        F.sum("amount").over(window),
    )
    result_df = with_running_totals(df, order_by, {"so_far": "amount"}, by)
    assert_same_rows(
        result_df.select("id", "so_far", "so_far_total").collect(),
        expected_df.collect(),
    )


def test_running_totals_split_hot_key_across_partitions(spread_spark):
    result_df = with_running_totals(
        create_skewed_df(spread_spark), ["id"], {"so_far": "amount"}, ["key"]
    )
    assert max_partition_size(result_df.filter("so_far >= 0")) < ROWS / 2


def test_forward_fill_propagates_across_all_null_partitions(spread_spark):
    df = create_skewed_df(spread_spark, 6_000).withColumn(
        "mark", expr("IF(id % 2503 = 500, id, NULL)")
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.withColumn("mark", last("mark", True).over(window))
    assert_same_rows(
        forward_fill(df, "id", ["mark"], ["key"]).collect(), expected_df.collect()
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_k(create_skewed_df(spark), 3, ["amount", "id"], ["key"])
    )
    assert "Partial" in plan[plan.index("Exchange") :] and "WindowGroupLimit" in plan


def create_lookup_df(session):
    return materialize(
        session.range(0, 1000, 2).selectExpr("int(id) AS key", "-id AS label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(unusual_spark, how):
    df = create_skewed_df(unusual_spark, 20_000).withColumn(
        "key", expr("nullif(key, 6)")
    )
    result_df = lookup_join(df, create_lookup_df(unusual_spark), ["key"], how)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df.collect(),
        df.join(create_lookup_df(unusual_spark), "key", how).collect(),
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = create_skewed_df(session).select("key")
    assert (
        max_partition_size(df.join(create_lookup_df(session), "key", "left"))
        > ROWS * 0.6
    )
    assert (
        max_partition_size(lookup_join(df, create_lookup_df(session), ["key"], "left"))
        < ROWS * 0.2
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(create_skewed_df(spark), create_lookup_df(spark), ["key"])
    )
    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" not in get_executed_plan(
        lookup_join(
            create_skewed_df(low_threshold_spark),
            create_lookup_df(low_threshold_spark),
            ["key"],
        )
    )


@pytest.mark.parametrize(
    ("size", "key", "grade", "is_packed"),
    [
        (900, "nullif(id, 3)", "nullif(int(id % 5), 1)", True),
        (900, "id % 899", "int(id % 5)", False),
        (900, "id", "int(id)", False),
        (900, "id", "double(id % 5)", False),
        (2_000, "id", "int(id % 5)", False),
    ],
    ids=["nulls", "repeated key", "varied labels", "other type", "too many keys"],
)
def test_label_join_matches_native_join(spark, size, key, grade, is_packed):
    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    hashed_key = expr("nvl2(key, xxhash64(key), NULL)")
    df = create_skewed_df(low_threshold_spark, 6_000).selectExpr(
        "nullif(key, 6) AS key", "id"
    )
    labels = low_threshold_spark.range(size).selectExpr(
        f"{key} AS key",
        "array('a', '', NULL, 'A')[int(id % 4)] AS name",
        f"{grade} AS grade",
    )
    df, labels = (
        materialize(side.withColumn("key", hashed_key)) for side in (df, labels)
    )
    assert not fits_broadcast(labels)
    result_df = label_join(df, labels, "key")
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(result_df)
    ) == is_packed
    assert_same_rows(result_df.collect(), df.join(labels, "key", "left").collect())


def test_collect_literals_preserves_type_and_value(unusual_spark):
    summary_df = unusual_spark.sql(
        """SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS in_gap,
                  TIMESTAMP_NTZ '9999-12-31 00:00:00' + INTERVAL 157 MONTH AS far,
                  123456789012345678901234567890.1234 AS money, array(0.1D, 1e-300D) AS bounds,
                  CAST(NULL AS ARRAY<DATE>) AS nothing"""
    )
    for column, literal in collect_literals(summary_df).items():
        assert summary_df.filter(col(column).eqNullSafe(literal)).count() == 1
