import random
from itertools import combinations

import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from ledgerlens.session import create_local_df
from ledgerlens.sources.tables import read_table
from tests.helpers import assert_same_rows, sort_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, replace_words, make_text


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(8, 0), OverlapRule(16, 3)])
def test_every_substitution_set_has_a_disjoint_mask(rule):
    for positions in combinations(range(rule.window), rule.substitutions):
        assert any(set(mask).isdisjoint(positions) for mask in rule.masks())


def test_overlaps_match_brute_force(spark, either_size):
    rng = random.Random(5)
    items = [(i, make_text(40, i)) for i in range(6)]
    docs = []
    for i in range(40):
        passage = replace_words(items[i % 6][1], rng.sample(range(40), i // 3))
        docs.append(
            (i, f"{make_text(i % 5, 100 + i)} {passage} {make_text(i % 3, 200 + i)}")
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in docs
        for item_id, item in items
        for overlap in brute_force.overlaps(doc.split(), item.split(), 13, 2)
    ]
    assert 20 < len({doc_id for doc_id, *_ in expected}) < 40
    assert_same_rows(
        find_overlaps(make_documents(spark, docs), make_benchmark(spark, items)),
        expected,
    )


def test_handles_edge_cases_short_items_and_shared_windows(spark):
    long_text = make_text(20, 1)
    short_text = make_text(9, 2)
    benchmark_df = make_benchmark(
        spark,
        [(7, long_text), (3, long_text), (4, short_text), (5, "the other"), (6, None)],
    )
    words = long_text.split()
    extra_rows = [
        (1, f"{make_text(200_000, 3)} {', '.join(words).upper()}!"),
        (2, f"before {short_text}"),
        (3, replace_words(short_text, [8])),
        (4, " ".join(words[:12])),
        (5, " ".join(words[12:])),
        (None, long_text),
    ]
    docs_df = make_documents(spark, EDGE_CASE_ROWS + extra_rows)
    flagged_rows = collect_rows(flag_contamination(docs_df, benchmark_df))
    assert len(flagged_rows) == len(EDGE_CASE_ROWS + extra_rows)
    assert [row for row in flagged_rows if row[1:] != (False, 0, 0, None)] == [
        (None, True, 2, 20, 3),
        (1, True, 2, 20, 3),
        (2, True, 1, 9, 4),
        (3, True, 1, 9, 4),
        (907, True, 1, 2, 5),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    expected = [
        row for row in EDGE_CASE_ROWS if row != (907, "the other")
    ] + extra_rows[3:5]
    assert collect_rows(clean_df, "doc_id", "text") == sort_rows(expected)


def test_short_items_use_item_length_as_window(spark, caplog):
    items = [(size, make_text(size, size)) for size in range(1, 14)]
    passages = []
    for size, item in items:
        edits = [[], *([pos] for pos in range(size)), [0, size - 1]]
        passages += [replace_words(item, positions) for positions in edits] + [
            item.rpartition(" ")[0]
        ]
    docs = [
        (i, f"{make_text(i % 3, 100 + i)} {passage}")
        for i, passage in enumerate(passages)
    ]
    max_substitutions = {size: (size >= 8) + (size >= 13) for size, _ in items}
    expected = [
        (doc_id, size, *overlap)
        for doc_id, doc in docs
        for size, item in items
        for overlap in brute_force.overlaps(
            doc.split(), item.split(), size, max_substitutions[size]
        )
    ]
    benchmark_df = make_benchmark(spark, items + [(20, None), (21, "?!")])
    assert_same_rows(find_overlaps(make_documents(spark, docs), benchmark_df), expected)
    assert "have no word: 2" in caplog.text and "by chance: 7" in caplog.text


def test_shared_window_matches_every_occurrence(spark, either_size):
    shared_text = make_text(30, 1)
    padded_text = f"{make_text(10, 2)} {shared_text} {make_text(10, 3)}"
    items = [(1, shared_text), (2, padded_text), (3, f"{shared_text} {shared_text}")]
    docs_df = make_documents(spark, [(8, padded_text)])
    benchmark_df = make_benchmark(spark, items + items[:1])
    expected = [
        (8, item_id, *overlap)
        for item_id, item in items
        for overlap in brute_force.overlaps(padded_text.split(), item.split(), 13, 2)
    ]
    assert_same_rows(find_overlaps(docs_df, benchmark_df), expected)
    assert collect_rows(flag_contamination(docs_df, benchmark_df)) == [
        (8, True, 4, 50, 2)
    ]


def test_handles_empty_input(spark):
    text = make_text(20, 1)
    flagged_df = flag_contamination(
        make_documents(spark, [(1, text)]), make_benchmark(spark, [])
    )
    assert collect_rows(flagged_df) == [(1, False, 0, 0, None)]
    assert (
        collect_rows(
            flag_contamination(
                make_documents(spark, []), make_benchmark(spark, [(1, text)])
            )
        )
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_data):
    items = [
        text
        for (text,) in collect_rows(read_table(spark, medium_data, "benchmark"), "text")
    ]
    docs = collect_rows(read_table(spark, medium_data, "documents"), "doc_id", "text")
    verbatim_ids = {
        (doc_id,) for doc_id, text in docs if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, medium_data).filter(
        "contaminated"
    )
    flagged_ids = set(collect_rows(flagged_df, "doc_id"))
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(verbatim_ids)
    )
