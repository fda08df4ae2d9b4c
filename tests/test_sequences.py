import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, spark_partition_id

from ledgerlens.errors import NotEnoughDataError
from ledgerlens.operators import sequences
from ledgerlens.session import ROWS_PER_TASK
from ledgerlens.settings import SequenceSettings
from tests.helpers import make_purchase_lines, make_ledger, collect_rows


def test_sequences_vocabulary_and_windows_on_small_ledger(spark):
    lines_df = make_ledger(
        spark,
        make_purchase_lines(
            {1: ["B", " A", "A\xa0", "B"], 2: ["A", None, "B"], 3: [" "]}
        ),
    )
    vocabulary = sequences.sku_vocabulary(lines_df, SequenceSettings(min_count=2))
    skus = [sku for *_, sku in collect_rows(sequences.purchase_sequences(lines_df))]
    assert skus == [*"BAABA", "nan", "B", ""]
    assert collect_rows(vocabulary.frame) == [("A", 3, 3), ("B", 2, 3)]
    assert collect_rows(
        sequences.training_windows(lines_df, vocabulary, 3).expand()
    ) == [
        (1, 3, [0, 2, 3], 3),
        (1, 4, [2, 3, 3], 2),
        (2, 3, [0, 3, 1], 2),
    ]
    assert collect_rows(sequences.last_windows(lines_df, vocabulary, 3)) == [
        (1, 4, [3, 3, 2]),
        (2, 3, [3, 1, 2]),
        (3, 1, [0, 0, 1]),
    ]


@pytest.mark.parametrize("length", [2, 50, 300])
def test_windows_span_chunk_and_partition_boundaries(spark, either_size, length):
    rng = np.random.default_rng(0)
    skus_by_customer = {
        n: [f"S{i}" for i in rng.integers(40, size=n)]
        for n in (1, 2, 3, 255, 256, 257, 700)
    }
    lines_df = make_ledger(spark, make_purchase_lines(skus_by_customer)[::-1])
    vocabulary = sequences.sku_vocabulary(lines_df, SequenceSettings(max_vocabulary=30))
    token_id_by_sku = dict(collect_rows(vocabulary.frame, "sku", "token_id"))

    expected = []
    for customer_id, skus in skus_by_customer.items():
        tokens = [0] * length + [token_id_by_sku.get(sku, 1) for sku in skus]
        for i in range(2, len(skus)):
            expected.append(
                (customer_id, i + 1, tokens[i : i + length], tokens[i + length])
            )
    windows = sequences.training_windows(lines_df, vocabulary, length)
    assert collect_rows(windows.expand()) == expected
    assert windows.n_windows == len(expected)


def test_short_sequences_have_last_window_but_no_training_windows(spark):
    lines_df = make_ledger(spark, make_purchase_lines({1: ["A", "B"]}))
    vocabulary = sequences.sku_vocabulary(lines_df)
    assert collect_rows(sequences.last_windows(lines_df, vocabulary, 3)) == [
        (1, 2, [0, 1, 1])
    ]
    with pytest.raises(NotEnoughDataError, match="No training windows"):
        sequences.training_windows(lines_df, vocabulary)


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark, set_options):
    set_options(
        {
            ROWS_PER_TASK: "5000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lines_df = spark.range(90_000).selectExpr(
        "id AS line_seq",
        "if(id % 3 = 0, -1, id DIV 30) AS customer_id",
        "timestamp_ntz'2023-01-01' AS invoice_ts",
        "string(id) AS stock_code",
    )
    result_df = sequences.purchase_sequences(lines_df)
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        count_if(result_df.pos > 0).alias("n")
    )
    assert partition_counts_df.agg(F.max("n")).first()[0] < 10_000
    assert (
        result_df.filter("customerid = -1 AND bigint(sku) = 3 * (pos - 1)").count()
        == 30_000
    )
