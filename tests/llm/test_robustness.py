"""Test that task retries do not affect results and that row-wise operators do not shuffle."""

import pytest

from ledgerlens.llm import documents as reading
from ledgerlens.llm import queries
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.jaccard_join import jaccard_groups
from ledgerlens.llm.suffix_dedup import remove_repeats
from tests.helpers import physical_plan, collect_rows
from tests.llm.corpus import make_documents, replace_words, make_text
from tests.test_failures import fail_first_attempt


@pytest.mark.parametrize("operator", [exact_duplicates, jaccard_groups, remove_repeats])
def test_task_retries_do_not_create_false_duplicates(spark, operator):
    texts = [
        make_text(200, 1),
        make_text(200, 1),
        replace_words(make_text(200, 1), [100]),
        make_text(200, 2),
    ]
    docs_df = make_documents(spark, list(enumerate(texts))).coalesce(1)
    assert collect_rows(operator(fail_first_attempt(docs_df))) == collect_rows(
        operator(docs_df)
    )


@pytest.mark.parametrize(
    "query",
    [queries.pii_pseudonyms, queries.sentencepiece_round_trip, queries.license_scan],
)
def test_large_table_scan_prunes_columns_and_avoids_shuffle(
    spark, small_data, monkeypatch, query
):
    monkeypatch.setattr(reading, "_SMALLEST_SPLIT", 0)
    plan = physical_plan(query(spark, small_data))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
