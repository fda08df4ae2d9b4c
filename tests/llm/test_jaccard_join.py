import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import jaccard_tiles, queries
from ledgerlens.llm.arrays import sizes_to_offsets
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.divide_skip import InvertedIndex
from ledgerlens.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from ledgerlens.llm.jaccard_tiles import JoinSettings
from ledgerlens.session import create_local_df
from tests.helpers import assert_same_rows, sort_rows, collect_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, replace_words, make_text


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 10**6), st.integers(1, 150), st.integers(1, 12))
def test_inverted_index_search_matches_brute_force(seed, n_sets, min_overlap):
    rng = random.Random(seed)
    *sets, query = (
        {int(rng.expovariate(0.03)) for _ in range(25)} for _ in range(n_sets + 1)
    )
    tokens = np.array([token for token_set in sets for token in token_set])
    index = InvertedIndex(tokens, sizes_to_offsets(list(map(len, sets))), 8)
    id_limit = rng.randint(0, n_sets)
    matches = index.search(np.array(list(query)), min_overlap, id_limit)
    overlaps = [
        (i, len(token_set & query)) for i, token_set in enumerate(sets[:id_limit])
    ]
    assert list(zip(*matches)) == [pair for pair in overlaps if pair[1] >= min_overlap]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    roots_df = connected_components(create_local_df(spark, edges, "a long, b long"))
    expected = [(i, 0) for i in range(1, 60)] + [
        (i, 100) for i in (*range(101, 150), 200)
    ]
    assert collect_rows(roots_df) == expected


def make_near_duplicate_corpus() -> list[tuple]:
    """Build borderline and exact duplicates, a chain of overlapping texts and a shared prefix."""
    rng = random.Random(3)
    base_text = make_text(100, 1)
    chain_words = make_text(400, 2).split()
    texts = [
        replace_words(base_text, rng.sample(range(100), rng.randint(0, 3)))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{make_text(60, 4)} {make_text(i, 100 + i)}" for i in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [
        JoinSettings(),
        JoinSettings(tile_shingles=2000),
        JoinSettings(width=2, percent=55),
    ],
)
def test_groups_and_links_match_brute_force(spark, as_if_huge, join):
    rows = make_near_duplicate_corpus()
    expected = brute_force.jaccard_groups(rows, join.width, join.percent)
    assert_same_rows(jaccard_groups(make_documents(spark, rows), join), expected)


def test_highly_similar_documents_are_linked_without_tile_comparisons(
    spark, monkeypatch
):
    base_text = make_text(300, 1)
    original_search = jaccard_tiles._search
    tile_row_counts = []

    def search_spy(sets, tiles, others, join_settings):
        tile_row_counts.append(tiles.count())
        return original_search(sets, tiles, others, join_settings)

    monkeypatch.setattr(jaccard_tiles, "_search", search_spy)
    rows = [(i, replace_words(base_text, [i % 300, i // 10])) for i in range(3000)]
    groups_df = jaccard_groups(make_documents(spark, rows + rows[:50]))
    assert set(collect_rows(groups_df, "component_id", "n_links")) == {(0, 3049)}
    assert tile_row_counts == [0]


def test_links_between_cliques_and_neighbours_are_counted_once(spark):
    rng = random.Random(5)
    first_text = make_text(200, 1)
    base_texts = [
        first_text,
        replace_words(first_text, [20, 90, 160]),
        make_text(200, 2),
    ]
    rows = [
        (
            i,
            replace_words(
                rng.choice(base_texts), rng.sample(range(200), rng.randint(0, 4))
            ),
        )
        for i in range(240)
    ]
    groups_df = jaccard_groups(
        make_documents(spark, rows), JoinSettings(tile_shingles=1500)
    )
    assert_same_rows(groups_df, brute_force.jaccard_groups(rows))


def test_keeps_one_document_per_large_group(spark):
    rows = make_near_duplicate_corpus()
    expected_ids = {
        (component,) for _, _, component, _ in brute_force.jaccard_groups(rows)
    }
    deduped_df = drop_near_duplicates(
        make_documents(spark, rows), JoinSettings(tile_shingles=1000)
    )
    assert collect_rows(deduped_df, "doc_id") == sorted(expected_ids)


def test_handles_threshold_boundary_edge_cases_and_long_texts(spark):
    words = make_text(104, 1).split()
    long_text = make_text(100_000, 2)
    rows = EDGE_CASE_ROWS + [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, "Two\tWORDS"),
        (5, "two words "),
        (None, "two  words"),
        (6, "two words é"),
        (7, "two words É"),
        (8, long_text),
        (9, replace_words(long_text, range(0, 100_000, 100))),
    ]
    docs_df = make_documents(spark, rows)
    expected = brute_force.jaccard_groups(rows)
    assert [row[2] for row in expected[-10:]] == [1, 1, 3, 4, 4, 4, 6, 7, 8, 8]
    assert_same_rows(jaccard_groups(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    representatives = {
        row
        for row, (doc_id, _, component, _) in zip(rows, expected)
        if doc_id == component
    }
    assert deduped_df.columns == docs_df.columns and collect_rows(
        deduped_df, "doc_id", "text"
    ) == sort_rows(representatives)


def test_handles_empty_input(spark):
    assert collect_rows(jaccard_groups(make_documents(spark, []))) == []


def test_sample_matches_reference_sql(spark, medium_data):
    columns, expected = run_sql(queries.JACCARD_JOIN_SQL, medium_data)
    result_df = queries.jaccard_join(spark, medium_data)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
