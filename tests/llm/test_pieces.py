from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.errors import AnalysisError, MissingInputError
from ledgerlens.llm import queries
from ledgerlens.llm.pieces import PieceModel, decode_pieces, encode_pieces
from ledgerlens.session import create_local_df
from ledgerlens.sources.tables import read_table
from tests.helpers import assert_same_rows, sort_rows, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_text

TEXT_FRAGMENTS = st.sampled_from(
    [" ", " " * 19, "▁", "the", "ing", "a" * 31, "=" * 60, "<s>", "<0x41>", "\n"]
)
TEXTS = st.lists(TEXT_FRAGMENTS | st.text(max_size=6), max_size=12).map("".join)
TOKEN_IDS = st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(check_every=1)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=6))
def test_encoding_matches_sentencepiece(model, texts):
    assert model.vocabulary.encode(texts).to_pylist() == list(
        map(model.library().encode, texts)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TOKEN_IDS, max_size=8), max_size=5))
def test_decoding_arbitrary_ids_matches_sentencepiece(model, id_lists):
    decoded = model.vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [model.library().decode(ids) for ids in id_lists]


def test_raises_on_encoding_mismatch_or_missing_model(model):
    corrupt_vocab = replace(
        model.vocabulary, pair_ranks=model.vocabulary.pair_ranks.clip(min=10**6)
    )
    with pytest.raises(AnalysisError, match="encodes differently"):
        replace(model, vocabulary=corrupt_vocab).encode(
            [b"internationalization notwithstanding"]
        )
    with pytest.raises(MissingInputError):
        PieceModel.load("no/such.model")


def test_handles_edge_cases_long_texts_and_empty_input(spark, model):
    rows = EDGE_CASE_ROWS + [(1, make_text(50_000, 1)), (2, "abc" * 20_000)]
    encoded_df = encode_pieces(make_documents(spark, rows), model)
    assert collect_rows(encoded_df) == sort_rows(
        (doc_id, model.library().encode(text or "")) for doc_id, text in rows
    )
    assert collect_rows(decode_pieces(encoded_df, model)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert collect_rows(encode_pieces(make_documents(spark, []), model)) == []
    null_ids_df = create_local_df(spark, [(1, None)], "doc_id long, ids array<int>")
    assert collect_rows(decode_pieces(null_ids_df, model)) == [(1, "")]


def test_sample_matches_sentencepiece(spark, medium_data, model):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, medium_data, "documents"), "doc_id", "text"
    ):
        ids = model.library().encode(text)
        digests = sha256(",".join(map(str, ids))), sha256(model.library().decode(ids))
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.sentencepiece_round_trip(spark, medium_data), expected)
