"""End-to-end tests for queries with no SQL equivalent, on a small ledger with edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from ledgerlens.queries import anomalies, clustering, customers, sequences
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_purchase_lines,
    column,
    make_ledger,
    make_line,
    collect_rows,
)

N_CUSTOMERS = 31
IDENTICAL_CUSTOMERS = (28, 29)
BULK_BUYER = 0

TRAINING_QUERIES = (
    clustering.present_best_variant,
    clustering.seed_stability,
    clustering.segment_by_features,
    clustering.segment_by_autoencoder,
    clustering.segment_by_sequence,
    anomalies.rank_anomalies,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a test ledger and return its directory.

    The ledger has two purchase patterns, two identical customers, a bulk buyer,
    a customer with a single line, and invalid lines that cleaning removes.
    """
    skus_by_customer = {
        i: (("ABC", "WXYZ")[i % 2] * 9)[i % 3 :][: 4 + i // 2] for i in range(28)
    }
    purchase_lines = make_purchase_lines(
        skus_by_customer
        | dict.fromkeys(IDENTICAL_CUSTOMERS, ["A", " B", None, "", "A"])
        | {30: "Q"}
    )
    bulk_lines = [
        make_line(customer_id=BULK_BUYER, invoice_no=None, quantity=9000, price=3.5)
    ] * 2
    invalid_lines = [
        make_line(customer_id=None),
        make_line(customer_id=77, invoice_no="\xa0C1"),
        make_line(customer_id=77, invoice_ts=None),
        make_line(customer_id=77, quantity=-1),
        make_line(customer_id=77, price=float("nan")),
    ]
    ledger_dir = tmp_path_factory.mktemp("ledger")
    make_ledger(spark, purchase_lines + bulk_lines + invalid_lines).write.parquet(
        str(ledger_dir / "invoice_lines.parquet")
    )
    return str(ledger_dir)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(query, spark, data_dir) for query in TRAINING_QUERIES
        }
        yield lambda query: futures[query].result()


@pytest.mark.parametrize(
    ("variant", "query"),
    [
        ("features", clustering.segment_by_features),
        ("ae", clustering.segment_by_autoencoder),
        ("seq", clustering.segment_by_sequence),
    ],
)
def test_segmentation_is_consistent_across_queries(
    spark, data_dir, result_of, variant, query
):
    segmented_df = result_of(query)
    labels = column(segmented_df, "label")
    first_row = segmented_df.first()
    if variant == "features":
        points = column(customers.customer_points(spark, data_dir), "point")
    else:
        points = column(segmented_df, "embedding")

    id_a, id_b = IDENTICAL_CUSTOMERS
    assert len(labels) == N_CUSTOMERS and set(labels) == set(range(first_row.k))
    assert labels[id_a] == labels[id_b] and np.array_equal(points[id_a], points[id_b])
    assert first_row.silhouette == pytest.approx(brute_force.silhouette(points, labels))

    best_variant_row = result_of(clustering.present_best_variant).first()
    assert best_variant_row[f"silhouette_{variant}"] == pytest.approx(
        first_row.silhouette
    )
    stability_df = result_of(clustering.seed_stability).filter(f"variant = '{variant}'")
    assert collect_rows(stability_df, "k") == [(first_row.k,)] * 10


def test_bulk_buyer_is_top_ranked_anomaly(result_of):
    ranking_df = result_of(anomalies.rank_anomalies)
    assert sorted(column(ranking_df, "anomaly_rank")) == list(range(1, N_CUSTOMERS + 1))
    assert ranking_df.filter("anomaly_rank = 1").first().customerid == BULK_BUYER
    identical_customers_df = ranking_df.filter(
        ranking_df.customerid.isin(*IDENTICAL_CUSTOMERS)
    )
    assert len(set(collect_rows(identical_customers_df, "if_score", "ae_mse"))) == 1


def test_sampling_and_splitting_preserve_windows(spark, data_dir):
    windows_df = sequences.next_token_windows(spark, data_dir)
    split_df = sequences.shuffled_split(spark, data_dir)
    assert_same_rows(sequences.cap_samples(spark, data_dir), windows_df)
    assert_same_rows(split_df.drop("split"), windows_df)
    assert split_df.filter("split = 'train'").count() == 4 * windows_df.count() // 5
