import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from ledgerlens.llm import queries, suffix_dedup
from ledgerlens.llm.documents import texts_by_key
from ledgerlens.llm.suffix_buckets import anchor_lengths, split_into_runs
from ledgerlens.llm.suffix_dedup import remove_repeats
from ledgerlens.llm.suffix_sorting import DIFFERENCE_COVER, PERIOD, SuffixSorter
from ledgerlens.sources.tables import read_table
from tests.helpers import assert_same_rows, sort_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_text

TEXT_FRAGMENTS = st.sampled_from(
    [b"a", b"\0", b"\xff", b"ab" * 70, b"a" * 150, make_text(40, 1).encode()]
)
REPETITIVE_TEXTS = st.lists(TEXT_FRAGMENTS, max_size=12).map(b"".join)
DEPTHS = st.sampled_from([1, 7, 64, 127, 200, 400])


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(REPETITIVE_TEXTS, DEPTHS)
def test_sorted_blocks_form_suffix_array(text, depth):
    suffixes = np.arange(max(len(text) - depth + 1, 0))
    groups = [
        [text[offset : offset + depth] for offset in order[start:end]]
        for order, tie_bounds in SuffixSorter(text, depth).sorted_blocks(
            suffixes, block_size=100
        )
        for start, end in zip(tie_bounds, tie_bounds[1:])
    ]
    expected = sorted(text[offset : offset + depth] for offset in suffixes)
    assert [substring for group in groups for substring in group] == expected
    assert [set(group) for group in groups] == [
        {substring} for substring in sorted(set(expected))
    ]


@settings(deadline=None)
@given(st.lists(REPETITIVE_TEXTS, max_size=3), DEPTHS)
def test_equal_substrings_map_to_same_bucket(texts, depth):
    for anchor_length in anchor_lengths(depth):
        buckets, covered = {}, []
        for i, start, size, anchor, may_repeat in zip(
            *split_into_runs(texts, depth, anchor_length)
        ):
            substrings = [
                texts[i][offset : offset + depth]
                for offset in range(start, start + size)
            ]
            covered += [(i, offset) for offset in range(start, start + size)]
            assert all(
                buckets.setdefault(substring, anchor) == anchor
                for substring in substrings
            )
            assert may_repeat or len(set(substrings)) == size
        assert covered == [
            (i, offset)
            for i, text in enumerate(texts)
            for offset in range(len(text) - depth + 1)
        ]


def assert_matches_brute_force(result_df, texts, min_length):
    reference = brute_force.find_repeated_spans([text for _, text in texts], min_length)
    expected = [
        (doc_id, len((text or "").encode()), *doc_result)
        for (doc_id, text), doc_result in zip(texts, reference)
    ]
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(deduped))
        for doc_id, n_bytes, spans, deduped in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_boundaries_edge_case_rows_and_long_texts(spark):
    passage = make_text(200, 1)[:400]
    short_passage = make_text(200, 2)[:399]
    texts = EDGE_CASE_ROWS + [
        (1, f"<{passage}>{short_passage}."),
        (2, f"{make_text(60_000, 3)}[{passage}]{short_passage},"),
        (3, passage[:200]),
        (4, passage[200:]),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "start " + "é, " * 30_000 + "end"),
        (8, f"é{make_text(100, 4)}é"),
        (8, f"ĩ{make_text(100, 4)}è"),
        *[(None, make_text(100, 5))] * 2,
    ]
    assert_matches_brute_force(remove_repeats(make_documents(spark, texts)), texts, 400)


@pytest.mark.parametrize("bucket_runs", [2, 4000])
def test_splitting_skewed_buckets_preserves_results(spark, as_if_huge, bucket_runs):
    rng = random.Random(1)
    common_text = make_text(40, 1)
    excerpts = [
        common_text[rng.randrange(150) : -rng.randrange(1, 150)] for _ in range(80)
    ]
    texts = [
        (doc_id, make_text(9, doc_id, 3) + excerpt + make_text(9, -doc_id))
        for doc_id, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(
        remove_repeats(make_documents(spark, texts), 60, bucket_runs), texts, 60
    )


def test_duplicate_runs_are_extracted_once(spark, monkeypatch):
    original_split = suffix_dedup._split_crowded
    run_texts = []

    def split_spy(runs, *args):
        run_texts.extend(bytes(row.text) for row in runs.frame.collect())
        return original_split(runs, *args)

    monkeypatch.setattr(suffix_dedup, "_split_crowded", split_spy)
    common_text = make_text(400, 1)
    texts = [(doc_id, common_text) for doc_id in range(50)] + [
        (50, f"{common_text[:900]}#{common_text[900:1500]}")
    ]
    assert_matches_brute_force(remove_repeats(make_documents(spark, texts)), texts, 400)
    assert 0 < len(run_texts) == len(set(run_texts))


def test_resplit_distributes_single_partition_across_tasks(spark):
    texts_df = texts_by_key(
        make_documents(
            spark, [(doc_id, make_text(20, doc_id)) for doc_id in range(100)]
        )
    )
    runs_df = texts_df.withColumn("start", lit(0).cast("long")).coalesce(1)
    partition_ids_df = (
        suffix_dedup._resplit_runs(runs_df, 60, 55)
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == 8


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(make_documents(spark, []))) == []


def test_matches_brute_force_on_sample_data(spark, medium_data):
    doc_ids, texts = zip(
        *collect_rows(read_table(spark, medium_data, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            brute_force.sha256(deduped),
        )
        for doc_id, text, (spans, deduped) in zip(
            doc_ids, texts, brute_force.find_repeated_spans(texts, 400)
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, medium_data), expected)
