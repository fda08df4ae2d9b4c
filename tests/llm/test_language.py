import random

import numpy as np
import pytest

from ledgerlens.errors import AnalysisError
from ledgerlens.llm import queries
from ledgerlens.llm.language import (
    FilterSettings,
    fit_language_filters,
    identify_language,
)
from ledgerlens.session import create_local_df
from ledgerlens.sources.tables import read_table
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents

LABELLED_SCHEMA = "text string, lang string"


def make_synthetic_text(alphabet: str, n_words: int, seed: int) -> str:
    """Generate random six-letter words from ``alphabet`` to simulate a language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(n_words))


def test_identifies_language_of_held_out_documents(spark, medium_data):
    predictions_df = queries.language_id(spark, medium_data)
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = predictions_df.filter("held_out").join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    results = collect_rows(held_out_df, "lang", "lang_pred", "score")
    assert np.mean([lang == lang_pred for lang, lang_pred, _ in results]) > 0.95
    assert all(0 <= score <= 1 for *_, score in results)


def test_supports_multi_byte_language_masks(spark):
    alphabets = {
        f"l{i}": "".join(chr(0x4E00 + 3 * i + j) for j in range(5)) for i in range(19)
    }
    train_rows = [
        (make_synthetic_text(alphabet, 900, 1), lang)
        for lang, alphabet in alphabets.items()
    ]
    filters = fit_language_filters(create_local_df(spark, train_rows, LABELLED_SCHEMA))
    test_rows = [
        (i, make_synthetic_text(alphabet, 8, 2))
        for i, alphabet in enumerate(alphabets.values())
    ]
    predictions_df = identify_language(make_documents(spark, test_rows), filters)
    assert collect_rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(alphabets)
    )


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    train_rows = [
        (make_synthetic_text("abcdefgh", 3000, 1), "crowded"),
        (make_synthetic_text("uvwxyz", 150, 2), "sparse"),
    ]
    settings = FilterSettings(slot_bits=12)
    filters = fit_language_filters(
        create_local_df(spark, train_rows, LABELLED_SCHEMA), settings
    )
    assert filters.false_positive_rates()[0] > 0.7
    predictions_df = identify_language(
        make_documents(spark, [(1, make_synthetic_text("uvwxyz", 300, 3))]), filters
    )
    assert collect_rows(predictions_df, "lang_pred") == [("sparse",)]


def test_handles_edge_cases_ties_and_long_texts(spark):
    train_rows = [
        ("aaa aaa aaa", "most"),
        ("bbb", "less"),
        (None, "none"),
        ("ccc", None),
        ("1", "x"),
    ]
    filters = fit_language_filters(create_local_df(spark, train_rows, LABELLED_SCHEMA))
    assert filters.languages == ["most", "less"]
    extra_rows = [(1, "ccc"), (2, "aaa " * 50_000 + "BBB, " * 200_000)]
    predictions = identify_language(
        make_documents(spark, EDGE_CASE_ROWS + extra_rows), filters
    ).collect()
    predictions_by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    assert {predictions_by_id[doc_id] for doc_id in (901, 902, 903, 904)} == {
        ("und", 0.0)
    }
    assert predictions_by_id[1] == predictions_by_id[905] == ("most", 0.0)
    assert predictions_by_id[2][0] == "less"


def test_handles_empty_input(spark):
    filters = fit_language_filters(create_local_df(spark, [], LABELLED_SCHEMA))
    assert collect_rows(
        identify_language(make_documents(spark, [(1, "text")]), filters)
    ) == [(1, "und", 0.0)]
    assert collect_rows(identify_language(make_documents(spark, []), filters)) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(AnalysisError, match="more than 256"):
        fit_language_filters(
            create_local_df(spark, [("a", str(i)) for i in range(257)], LABELLED_SCHEMA)
        )
