import hashlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import sha2, unhex

from ledgerlens.llm import exact_dedup, queries
from ledgerlens.llm.cuckoo import CuckooFilter, DigestIndexShard
from ledgerlens.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    drop_indexed_duplicates,
    exact_duplicates,
)
from tests.helpers import assert_same_rows, sort_rows, collect_rows, run_sql
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_text


def make_digests(numbers) -> list[bytes]:
    return [hashlib.sha256(b"%d" % number).digest() for number in numbers]


def test_overflow_resizes_filter_without_losing_keys():
    shard = DigestIndexShard(CuckooFilter.with_buckets(1), {})
    keys = make_digests(range(14_000))
    assert shard.insert(keys, [1] * len(keys)) == set()
    assert len(shard.filter.buckets) == 4096
    assert shard.filter.may_contain(keys).all()
    absent_keys = make_digests(range(-100_000, 0))
    assert 0 < shard.filter.may_contain(absent_keys).sum() < 40
    assert not any(shard.holds(absent_keys))


def test_keys_with_same_fingerprint_are_deleted_independently():
    colliding_keys = [bytes(31) + b"a", bytes(31) + b"b"]
    shard = DigestIndexShard(CuckooFilter.with_buckets(2), {})
    assert shard.insert(colliding_keys, [1, 1]) == set()
    shard.delete([colliding_keys[0], bytes(32)], [1, 1])
    assert shard.holds(colliding_keys) == [False, True]


@settings(deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.lists(st.integers(0, 60)))))
def test_shard_behaves_like_a_multiset(operations):
    shard, expected = DigestIndexShard(CuckooFilter.with_buckets(1), {}), Counter()
    for is_insert, numbers in operations:
        keys = make_digests(numbers)
        if is_insert:
            expected += Counter(keys)
            assert shard.insert(keys, [1] * len(keys)) == {
                key for key in keys if expected[key] > 1
            }
        else:
            expected -= Counter(keys)
            shard.delete(keys, [1] * len(keys))
        assert shard.copies == expected and all(shard.holds(list(expected)))
        assert (shard.filter.buckets > 0).sum() == len(expected)


def test_handles_edge_cases_skewed_groups_and_long_texts(spark, either_size):
    long_text = make_text(200_000, 1)
    rows = EDGE_CASE_ROWS + [(i, "hot") for i in range(300)]
    rows += [
        (400, long_text),
        (401, long_text),
        (402, long_text + " "),
        (403, "Hot"),
        (None, "hot"),
    ]
    expected = []
    for doc_id, text in rows:
        group_ids = [i for i, other_text in rows if (other_text or "") == (text or "")]
        keep_id = max((i for i in group_ids if i is not None), default=None)
        expected.append(
            (doc_id, keep_id, len(group_ids), doc_id == keep_id, sha256(text))
        )
    docs_df = make_documents(spark, rows)
    assert_same_rows(exact_duplicates(docs_df), expected)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_rows(deduped_df, "doc_id", "text") == sort_rows(
        {row for row, expected_row in zip(rows, expected) if expected_row[3]}
    )


def test_digest_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: unhex(sha2(text[0:1], 256))
    )
    docs_df = make_documents(spark, [(1, "ab"), (2, "ac"), (3, "ab")])
    assert collect_rows(exact_duplicates(docs_df), "doc_id", "keep_id") == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_index_supports_incremental_updates(spark, tmp_path):
    corpus_df = make_documents(
        spark, [(1, "stays"), (2, "twice"), (3, "twice"), (4, "goes")]
    )
    index, duplicates_df = DigestIndex.empty(spark, 3).insert(corpus_df)
    assert [bytes(digest).hex() for (digest,) in collect_rows(duplicates_df)] == [
        sha256("twice")
    ]
    index.delete(corpus_df.filter("doc_id > 2")).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))

    incoming_df = make_documents(
        spark, [(5, "stays"), (6, "twice"), (7, "goes"), (8, "new")]
    )
    assert index.n_shards == 3 and index.probe(incoming_df).count() == 2
    assert collect_rows(
        drop_indexed_duplicates(incoming_df, index, corpus_df.filter("doc_id <= 2")),
        "doc_id",
    ) == [(7,), (8,)]


def test_handles_empty_input(spark):
    assert collect_rows(exact_duplicates(make_documents(spark, []))) == []


def test_sample_matches_reference_sql(spark, medium_data):
    columns, expected = run_sql(queries.EXACT_DEDUP_SQL, medium_data)
    result_df = queries.exact_dedup(spark, medium_data)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
