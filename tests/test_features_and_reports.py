"""Test features and reports against hand-computed results for a small, dirty ledger."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerlens.operators import distributions, features, segments
from ledgerlens.operators.cleaning import clean_lines, clean_lines_lenient
from ledgerlens.operators.scaling import (
    standardize,
    clean_features,
    filter_valid_vectors,
)
from ledgerlens.plans.ledger import QUARANTINE, audit_cleaning
from ledgerlens.queries.cleaning import clean_transactions
from ledgerlens.session import create_local_df
from ledgerlens.sources.orders import order_items
from tests.helpers import (
    assert_same_rows,
    column,
    make_ledger,
    make_line,
    physical_plan,
    collect_rows,
)


def make_sale(invoice_no, sku, quantity, day, hour, price, customer_id):
    return make_line(
        invoice_no=invoice_no,
        stock_code=sku,
        quantity=quantity,
        invoice_ts=day and datetime(2010, 1, day, hour),
        price=price,
        customer_id=customer_id,
    )


@pytest.fixture(scope="module")
def dirty(spark):
    return make_ledger(
        spark,
        [
            make_sale("1001", "A", 2, 1, 10, 5.0, 1),
            make_sale("1001\xa0", "B", 1, 1, 10, 10.0, 1),
            make_sale("1001", "B", 1, 1, 10, 10.0, 1),
            make_sale("1002", "A", 4, 4, 22, 5.0, 1),
            make_sale("1003", "A", 2, 2, 10, 5.0, 2),
            make_sale("1003", None, 1, 2, 10, 10.0, 2),
            make_sale("c1004", "C", 10, 1, 22, 2.0, 3),
            make_sale(None, "A", 1, 2, 10, 5.0, 4),
            make_sale("C1005", "A", 1, 9, 10, 5.0, None),
            make_sale("\tC1006", "A", 1, 9, 10, 5.0, 1),
            make_sale("1007", "A", -1, 9, 10, 0.0, 1),
            make_sale("1008", "A", 1, 9, 10, 0.0, 1),
            make_sale("1009", "A", 1, 9, 10, 5.0, None),
            make_sale("1010", "A", 1, None, 10, 5.0, 1),
            make_sale("1011", "A", 1, 9, 10, float("nan"), 1),
            make_sale("1012", "A", 1, 9, 10, float("inf"), 1),
        ],
    )


@pytest.fixture(scope="module")
def lines(dirty):
    return clean_lines(dirty)


@pytest.fixture(scope="module")
def customers(lines):
    return features.customer_features(lines)


@pytest.fixture(scope="module")
def groups(spark):
    labels = [
        (1, "x", 0),
        (2, "x", 1),
        (3, "x", 1),
        (4, "x", 1),
        (9, "x", 2),
        (1, "y", None),
    ]
    return create_local_df(spark, labels, "customerid bigint, scheme string, label int")


def test_cleaning_keeps_valid_sales_and_is_idempotent(dirty, lines):
    assert column(lines, "line_seq", "line_seq").tolist() == list(range(1, 9))
    assert collect_rows(clean_lines(lines)) == collect_rows(lines)
    assert column(clean_lines_lenient(dirty), "line_seq", "line_seq").tolist() == [
        *range(1, 9),
        10,
    ]


def test_audit_accounts_for_every_line(dirty, outputs):
    assert dict(audit_cleaning(dirty, outputs).collect()) == {
        "cancelled": 2,
        "no_customer": 1,
        "no_timestamp": 1,
        "bad_quantity": 1,
        "bad_price": 3,
        "kept": 8,
    }
    assert_same_rows(
        outputs.read_table(QUARANTINE).drop("outcome"), dirty.filter("line_seq > 8")
    )


def test_customer_features(lines, customers):
    assert_same_rows(
        customers,
        [
            (1, 2, 50.0, 8, 0.0, 2.0, 0.66),
            (2, 1, 20.0, 3, 2.5, 1.0, 0.49875),
            (3, 1, 20.0, 10, 3.0, 1.0, 0.62625),
            (4, 1, 5.0, 1, 2.5, 1.0, 0.375),
        ],
    )
    favor_recent_df = features.customer_features(lines, favor_recent=True)
    assert column(favor_recent_df, "rfm_score") == pytest.approx(
        [1.0, 0.58375, 0.45625, 0.46]
    )


def test_equal_spend_ranks_tie_despite_floating_point_error(spark):
    purchases = [
        make_line(price=0.1),
        make_line(price=0.2),
        make_line(price=0.3, customer_id=2),
    ]
    ranks_df = features.rfm_ranks(clean_lines(make_ledger(spark, purchases)))
    assert column(ranks_df, "m_rank").tolist() == [0.75, 0.75]


def test_lift_and_inactive_share_name_segments_independently(customers, groups):
    assert_same_rows(
        segments.segment_lift(customers, groups),
        [("x", 0, 1, 50.0, 50 / 23.75, "S1"), ("x", 1, 3, 15.0, 15 / 23.75, "S2")],
    )
    assert_same_rows(
        segments.compute_inactive_share(customers, groups),
        [("x", 0, 1, 0.0, 2.625, 0.25, "S2"), ("x", 1, 3, 1 / 3, 2.625, 0.25, "S1")],
    )
    assert collect_rows(segments.get_inactive_customers(customers, groups)) == [
        ("x", 3, 1, "S2", 3.0, 20.0, 1)
    ]


def test_z_score_is_null_when_cluster_means_are_equal(customers, groups):
    profile_df = segments.cluster_profile(
        customers.withColumn("rfm_score", lit(0.1)), groups
    )
    z_scores = dict(
        profile_df.filter("label = 0").select("feature", "z_score").collect()
    )
    assert z_scores["rfm_score"] is None
    assert (z_scores["spend_sum"], z_scores["recency_days"]) == pytest.approx((1, -1))


def test_single_line_ledger_has_well_defined_results(spark):
    single_line_df = clean_lines(make_ledger(spark, [make_line(price=2.0, quantity=3)]))
    customer_df = features.customer_features(single_line_df)
    assert collect_rows(features.rfm_ranks(single_line_df)) == [(1, 1.0, 1.0, 1.0, 1.0)]
    assert collect_rows(standardize(customer_df)) == [(1, [0.0] * 6)]
    assert_same_rows(
        distributions.price_quantity_hexbin(single_line_df), [(60, 34, 2.0, 3.0, 1)]
    )
    spend_histogram_df = distributions.clipped_histograms(customer_df).filter(
        "feature = 'spend_sum'"
    )
    summary_df = spend_histogram_df.agg(
        F.min("bin_low"), F.max("bin_high"), F.sum("n_customers")
    )
    assert summary_df.first() == (5.5, 6.5, 1)


def test_cleans_external_feature_tables(spark):
    schema = "customerid bigint, " + ", ".join(
        f"{name} string" for name in features.FEATURES
    )
    raw_df = create_local_df(
        spark, [(1, "2", "5.5", "?", "0", None, "1"), (2, *"2?1111")], schema
    )
    cleaned_df = clean_features(raw_df)
    assert (
        collect_rows(cleaned_df)
        == collect_rows(clean_features(cleaned_df))
        == [(1, 2.0, 5.5, None, 0.0, None, 1.0)]
    )


def test_only_complete_finite_vectors_are_valid(spark):
    vectors = [
        [1.0, 2.0],
        None,
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    df = create_local_df(spark, enumerate(vectors), "id int, embedding array<float>")
    assert collect_rows(filter_valid_vectors(df, "embedding", 2), "id", "point") == [
        (0, [1.0, 2.0])
    ]


def test_order_quantities_are_truncated_toward_zero(spark):
    items = [
        (1, 5, 2.9, None),
        (1, 5, float("nan"), "N"),
        (1, 5, 2.0**63, "R"),
        (1, 6, 1.0, "N"),
    ]
    schema = "l_orderkey int, l_partkey int, l_quantity double, l_returnflag string"
    part_df = create_local_df(spark, [(5, 1.5)], "p_partkey int, p_retailprice double")
    result_df = order_items(create_local_df(spark, items, schema), part_df)
    assert collect_rows(result_df, "invoice_no", "quantity") == [
        ("1", None),
        ("1", 2),
        ("C1", None),
    ]


@pytest.mark.parametrize("which", ["four customers", "sample"])
def test_approximate_ranks_are_within_tolerance_and_preserve_order(
    spark, lines, medium_data, which
):
    lines = clean_transactions(spark, medium_data) if which == "sample" else lines
    approximate_df = features.approximate_rfm_scores(lines)
    exact_df = features.rfm_ranks(lines)
    for rank_col in ("r_rank", "f_rank", "m_rank"):
        estimates = column(approximate_df, rank_col)
        ranks = column(exact_df, rank_col)
        assert np.abs(estimates - ranks).max() <= 0.002
        assert (np.diff(estimates[np.argsort(ranks)]) >= 0).all()
        assert len(set(zip(ranks, estimates))) == len(set(ranks))
    assert features.approximate_rfm_scores(lines.limit(0)).isEmpty()


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, small_data, set_options
):
    set_options({"spark.sql.maxMetadataStringLength": "1000"})
    cleaned_df = clean_transactions(spark, small_data)
    plan = physical_plan(features.customer_totals(cleaned_df))
    assert "GreaterThan(quantity,0)" in plan and "GreaterThan(price,0.0)" in plan
    assert "description" not in plan and "country" not in plan
    assert plan.count("Exchange") == 2
    assert "Exchange" not in physical_plan(cleaned_df)
