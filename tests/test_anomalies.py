import csv

import numpy as np
import pytest
from ledgerlens.queries.anomalies import isolation_forest_scores
from ledgerlens.queries.customers import customer_features, customer_points
from tests import brute_force
from tests.helpers import column


def test_scores_approximate_larger_reference_forest(spark, medium_data):
    expected = brute_force.isolation_scores(
        column(customer_points(spark, medium_data), "point"), 1000
    )
    scores = column(isolation_forest_scores(spark, medium_data), "if_score")
    assert (np.abs(scores - expected) <= 0.06).mean() >= 0.99
    assert scores.mean() == pytest.approx(expected.mean(), abs=0.01)
