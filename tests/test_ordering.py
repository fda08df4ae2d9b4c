import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    floor,
    rand,
    randn,
    spark_partition_id,
)

from ledgerlens.operators.ordering import percentile_ranks, running_totals
from ledgerlens.operators.quantiles import (
    approximate_cutoffs,
    collect_quantile_summaries,
    grouped_quantiles,
)
from ledgerlens.operators.sampling import (
    sample_at_most,
    train_validation_split,
    split_by_customer_id,
)
from ledgerlens.scratch import broadcast_if_small, materialize
from ledgerlens.session import BROADCAST_ROWS, ROWS_PER_TASK
from tests.helpers import assert_same_rows, column, physical_plan, collect_rows


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return data with a dominant group, a single-row group and one value in a third of rows."""
    rng = np.random.default_rng(0)
    values = np.where(rng.random(600) < 1 / 3, 7, rng.integers(-50, 200, 600))
    groups = [
        "lone",
        *rng.choice(["big", "small", "tiny"], 599, p=[0.8, 0.18, 0.02]).tolist(),
    ]
    return pd.DataFrame({"id": np.arange(600), "grp": groups, "amount": values})


def test_running_totals_match_pandas(spark, skewed, either_size):
    sorted_pdf = skewed.sort_values(["amount", "id"], ascending=[False, True])
    grouped_amounts = sorted_pdf.groupby("grp")["amount"]
    expected_pdf = sorted_pdf.assign(
        position=grouped_amounts.cumcount() + 1,
        group_size=grouped_amounts.transform("size"),
        running_sum=grouped_amounts.cumsum(),
        group_sum=grouped_amounts.transform("sum"),
    )
    df = spark.createDataFrame(skewed)
    result_df = running_totals(df, [desc("amount"), "id"], ["grp"], col("amount"))
    assert_same_rows(result_df, expected_pdf.values.tolist())


def test_percentile_ranks_average_ties(spark, skewed, either_size):
    materialized = materialize(spark.createDataFrame(skewed))
    overall_df = percentile_ranks(materialized, {"rank": "amount"}, "id")
    grouped_df = percentile_ranks(materialized, {"rank": "amount"}, "id", by=["grp"])
    assert column(overall_df, "rank", "id") == pytest.approx(
        skewed.amount.rank(pct=True)
    )
    assert column(grouped_df, "rank", "id") == pytest.approx(
        skewed.groupby("grp").amount.rank(pct=True)
    )


def test_quantiles_match_numpy(spark, skewed, either_size):
    probabilities = [0.0, 0.25, 0.5, 0.97, 1.0]
    rows = grouped_quantiles(
        spark.createDataFrame(skewed), "amount", probabilities, ["grp"]
    ).collect()
    assert len(rows) == 4
    for row in rows:
        values = skewed.amount[skewed.grp == row.grp]
        assert (row.n_values, row.lowest, row.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.quantiles == pytest.approx(np.quantile(values, probabilities))


def test_quantile_at_integer_index_returns_exact_value(spark):
    df = spark.range(101).select((col("id") / 7).alias("x"))
    assert collect_quantile_summaries(df, ["x"], [0.07, 0.57])["x"].quantiles == [
        7 / 7,
        57 / 7,
    ]


def test_large_sort_has_balanced_partitions_despite_ties(spark, set_options):
    set_options({ROWS_PER_TASK: "5000"})
    skewed_df = spark.range(40_000).withColumn("amount", expr("if(id % 3 = 0, 0, id)"))
    partition_counts_df = (
        running_totals(skewed_df, ["amount", "id"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 10_000


def test_broadcasts_only_tables_within_row_threshold(spark, set_options):
    set_options({BROADCAST_ROWS: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    small_join_df, large_join_df = (
        spark.range(100).join(broadcast_if_small(materialize(spark.range(n))), "id")
        for n in (10, 11)
    )
    assert "Broadcast" in physical_plan(small_join_df)
    assert "Broadcast" not in physical_plan(large_join_df)


def test_approximate_cutoffs_are_input_values_within_rank_tolerance(spark):
    df = spark.range(200_000, numPartitions=8).select(
        floor(exp(randn(1) * 3)).alias("x")
    )
    values = df.toArrow()["x"].to_numpy()
    rows = approximate_cutoffs(df, ["x"]).collect()
    assert [row.percent for row in rows] == [75, 95, 97, 99]
    for row in rows:
        assert row.n_values == len(values) and row.cutoff in values
        assert (values < row.cutoff).mean() <= row.percent / 100 + 0.001
        assert (values <= row.cutoff).mean() >= row.percent / 100 - 0.001
    assert approximate_cutoffs(df.where("x < 0"), ["x"]).isEmpty()


@pytest.mark.parametrize("n", [0, 1, 2, 5, 1003, 5_000_001])
def test_train_validation_split_has_exact_sizes(spark, n):
    split_df = train_validation_split(spark.range(n), ["id"])
    assert split_df.agg(count("*"), count_if(split_df.split == "train")).first() == (
        n,
        4 * n // 5,
    )


def test_sample_is_uniform_and_independent_of_row_order_and_partitioning(spark):
    df = spark.range(60_000).selectExpr("id % 3 AS customerid", "id DIV 3 AS pos")
    keys = ["customerid", "pos"]
    sample = collect_rows(sample_at_most(df, keys, 20_000))
    assert len(set(sample)) == 20_000
    assert sample == collect_rows(
        sample_at_most(df.orderBy(rand(1)).repartition(5), keys, 20_000)
    )
    assert sample != collect_rows(sample_at_most(df, keys, 20_000, seed=1))
    assert np.mean([customer_id == 0 for customer_id, _ in sample]) == pytest.approx(
        1 / 3, abs=0.02
    )
    assert np.mean([pos < 5000 for _, pos in sample]) == pytest.approx(1 / 4, abs=0.02)
    assert sample_at_most(df, keys, 70_000).count() == 60_000


@pytest.mark.parametrize(("n", "n_training"), [(1, 0), (4, 3), (5, 4), (99, 79)])
def test_split_by_customer_id_holds_out_highest_ids(spark, either_size, n, n_training):
    split_df = split_by_customer_id(
        spark.range(n).selectExpr("id * 7 - 20 AS customerid")
    )
    expected = ["train"] * n_training + ["validation"] * (n - n_training)
    assert column(split_df, "split").tolist() == expected
