import pytest

import corpus_pipeline
from ledgerlens.session import create_local_df
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, replace_words, make_text
from tests.llm.test_toxicity import text_of


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(0, 300, 2)] + [
        (1, None)
    ]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_local_df(
        spark, [(0, make_text(30, 999)), (1, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, data_dir):
    base_rows = [(doc_id, text_of(doc_id)) for doc_id in range(300)]
    injected_rows = [
        (401, text_of(1)),
        (402, replace_words(text_of(2), [0])),
        (403, f"{make_text(50, 998)} {replace_words(make_text(30, 999), [7, 15, 23])}"),
    ]
    make_documents(spark, base_rows + injected_rows + EDGE_CASE_ROWS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    expected = {
        (doc_id, text) for doc_id, text in base_rows if doc_id % 5 and doc_id != 1
    } | {injected_rows[0]}
    expected |= {(doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text is not None}

    result_df = corpus_pipeline.run_pipeline(spark, data_dir)
    assert collect_rows(result_df, "doc_id", "text") == sort_rows(expected)
    assert result_df.filter("n_tokens != size(ids)").isEmpty()


def test_filter_stages_preserve_schema_on_empty_input(spark, data_dir):
    empty_df = make_documents(spark, [])
    empty_df.write.parquet(f"{data_dir}/documents.parquet")
    results = [
        stage(spark, empty_df, data_dir) for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    assert all(df.isEmpty() for df in results)
    assert all(df.dtypes == empty_df.dtypes for df in results[:-1])
