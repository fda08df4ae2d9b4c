import random

import numpy as np
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.pu_learning import risk_gradients, sigmoid
from ledgerlens.llm.toxicity import (
    THRESHOLD,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    fit_toxicity_from_labels,
    score_toxicity,
)
from ledgerlens.session import create_local_df
from ledgerlens.sources.tables import read_table
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_text

# Synthetic insults used as test data.
TOXIC_WORDS = ["grobnik", "snarfle", "wibbet", "plonkus"]


def text_of(doc_id: int) -> str:
    """Generate a document's text, adding toxic words if its ID is a multiple of five."""
    return " ".join(
        [
            make_text(60, doc_id, 300),
            *random.Random(doc_id).sample(TOXIC_WORDS, 2 * (doc_id % 5 == 0)),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents(
        spark, EDGE_CASE_ROWS + [(doc_id, text_of(doc_id)) for doc_id in range(900)]
    )
    positives_df = docs_df.filter("doc_id % 15 = 0")
    return fit_toxicity(
        positives_df, docs_df, 0.2, ToxicitySettings(max_positives=50, shard_rows=300)
    )


@pytest.mark.parametrize(("shift", "overfitted"), [(0, False), (5, True)])
def test_non_negative_pu_risk_gradients_match_finite_differences(shift, overfitted):
    margins = np.random.default_rng(0).normal(size=(2, 6)) + [[shift], [-shift]]
    prior = 0.3

    def objective(positive, unlabelled):
        negative_risk = sigmoid(unlabelled).mean() - prior * sigmoid(positive).mean()
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else prior * sigmoid(-positive).mean() + negative_risk
        )

    perturbations = 1e-6 * np.eye(12).reshape(12, 2, 6)
    numerical_gradients = [
        (objective(*margins + delta) - objective(*margins - delta)) / 2e-6
        for delta in perturbations
    ]
    assert np.concatenate(risk_gradients(*margins, prior)) == pytest.approx(
        numerical_gradients, abs=1e-8
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    unseen_df = make_documents(
        spark, [(doc_id, text_of(doc_id)) for doc_id in range(1000, 1300)]
    )
    predicted = collect_rows(score_toxicity(unseen_df, model), "doc_id", "predicted")
    assert predicted == [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000, 1300)]


def test_handles_edge_case_rows_and_long_texts(spark, model):
    non_toxic_rows = EDGE_CASE_ROWS + [(1, make_text(200_000, 1, 300))]
    docs_df = make_documents(
        spark, non_toxic_rows + [(None, text_of(5)), (907, text_of(10).upper())]
    )
    scores = [
        score for (score,) in collect_rows(score_toxicity(docs_df, model), "score")
    ]
    assert len(scores) == len(non_toxic_rows) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_rows(
        filtered_df, "doc_id", "text"
    ) == sort_rows(non_toxic_rows)


def test_flags_long_uniformly_toxic_text(spark, model):
    long_text = " ".join(text_of(5 * i) for i in range(3000))
    assert collect_rows(
        score_toxicity(make_documents(spark, [(1, long_text)]), model), "predicted"
    ) == [(1,)]


def score_with_duplicates(spark, n_copies: int, labelled: bool) -> list[float]:
    """Fit and score 900 texts (one third labelled) plus `n_copies` duplicates of toxic text 0."""
    duplicate_ids = range(1000, 1000 + n_copies)
    texts = [(doc_id, text_of(doc_id)) for doc_id in range(900)] + [
        (doc_id, text_of(0)) for doc_id in duplicate_ids
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(0, 900, 3)]
    label_rows += [(doc_id, 1) for doc_id in duplicate_ids if labelled]
    docs_df = make_documents(spark, texts)
    labels_df = create_local_df(spark, label_rows, "doc_id long, toxic int")
    scored_df = score_toxicity(docs_df, fit_toxicity_from_labels(docs_df, labels_df))
    return [score for _, score in collect_rows(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def plain_scores(spark):
    return score_with_duplicates(spark, 0, False)


@pytest.mark.parametrize(
    ("n_copies", "labelled"), [(100, False), (450, False), (450, True)]
)
def test_duplicate_toxic_texts_do_not_change_scores(
    spark, plain_scores, either_size, n_copies, labelled
):
    scores = score_with_duplicates(spark, n_copies, labelled)
    is_toxic = [doc_id % 5 == 0 for doc_id in range(900)] + [True] * n_copies
    assert [score >= THRESHOLD for score in scores] == is_toxic
    assert scores == pytest.approx(plain_scores + plain_scores[:1] * n_copies)


def test_handles_no_positive_labels_and_empty_input(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    empty_df = make_documents(spark, [])
    labels_df = create_local_df(
        spark, [(901, None), (902, 0), (None, 0)], "doc_id long, toxic int"
    )
    assert drop_toxic(
        docs_df, fit_toxicity_from_labels(docs_df, labels_df)
    ).count() == len(EDGE_CASE_ROWS)
    prior_only_model = fit_toxicity(empty_df, empty_df, 0.25)
    assert score_toxicity(docs_df, prior_only_model).first().score == pytest.approx(
        0.25
    )
    assert collect_rows(score_toxicity(empty_df, prior_only_model)) == []


def test_holdout_recall_and_false_positive_rate_on_sample_data(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data)
    assert scored_df.columns == ["doc_id", "held_out", "score", "predicted"]
    holdout_df = scored_df.filter("held_out").join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    is_toxic, predicted = np.array(
        collect_rows(holdout_df, "toxic", "predicted"), bool
    ).T
    assert predicted[is_toxic].mean() > 0.6 and predicted[~is_toxic].mean() < 0.05
