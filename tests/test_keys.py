"""Dense surrogate keys equal a plain row_number, for any partition count and skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.keys import dense_surrogate_key


def _rows():
    # one hot leading value holding a third of the rows, NULLs, and distinct tails
    hot = [(1, f"t{i:04d}") for i in range(300)]
    rest = [(i, f"x{i}") for i in range(2, 602)]
    nulls = [(None, "n1"), (None, None), (5, None)]
    return hot + rest + nulls


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_keys_match_row_number(spark, parts):
    df = spark.createDataFrame(_rows(), "a bigint, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    keyed = dense_surrogate_key(df, order, "k", num_partitions=parts)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    got = sorted((r.k, r.a, r.b) for r in keyed.collect())
    want = sorted((r.k, r.a, r.b) for r in expected.collect())
    assert got == want
    assert [k for k, _, _ in got] == list(range(1, len(got) + 1))


def test_keys_are_stable_across_actions(spark):
    df = spark.createDataFrame(_rows(), "a bigint, b string")
    keyed = dense_surrogate_key(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], "k")
    first = sorted((r.k, r.a, r.b) for r in keyed.collect())
    second = sorted((r.k, r.a, r.b) for r in keyed.collect())
    assert first == second


def test_empty_input_gets_no_keys(spark):
    df = spark.createDataFrame([], "a bigint")
    assert dense_surrogate_key(df, [F.col("a").asc()], "k").count() == 0


def test_fact_joins_shuffle_when_nothing_may_be_broadcast(spark, data_dir):
    import os

    from starhouse.plans import star_queries

    source = os.path.join(data_dir, "sf0.001")
    want = sorted(map(str, star_queries.fact_sales(spark, source).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = star_queries.fact_sales(spark, source)
        got = sorted(map(str, df.collect()))
        assert "ShuffledHashJoin" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)
    assert got == want


@pytest.mark.parametrize("parts,max_rows", [(1, 10), (4, 10), (9, 10), (8, None)])
def test_next_in_group_matches_lead(spark, parts, max_rows):
    from starhouse.operators.keys import next_in_group

    # a hot group with a third of the rows, a NULL group, ties and NULL order values
    rows = [("hot", i % 50, i) for i in range(200)] + [(f"k{i % 37}", i, i) for i in range(300)]
    rows += [(None, 1, 1000), (None, 2, 1001), ("k1", None, 1002), ("solo", 5, 1003)]
    df = spark.createDataFrame(rows, "g string, s bigint, id bigint")
    order = [F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = next_in_group(df, "g", order, "s", "nxt", num_partitions=parts, max_group_rows=max_rows)
    want = df.withColumn("nxt", F.lead("s").over(Window.partitionBy("g").orderBy(*order)))
    key = lambda r: (r.g or "", r.id)
    assert sorted(map(tuple, got.collect()), key=lambda t: (t[0] or "", t[2])) == sorted(
        map(tuple, want.collect()), key=lambda t: (t[0] or "", t[2]))
