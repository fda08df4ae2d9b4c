from pyspark.sql.functions import col, lit

from ledgerlens.llm.documents import texts_by_key, exclude_rows
from ledgerlens.llm.exact_dedup import drop_exact_duplicates
from ledgerlens.llm.screens import PREFILTER_BYTES_CONF, prefilter_by_key
from ledgerlens.llm.suffix_dedup import remove_repeats
from ledgerlens.scratch import materialize
from tests.helpers import sort_rows, physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_text


def screen_multiples_of_ten(spark, n_rows: int):
    df = spark.range(n_rows)
    return prefilter_by_key(df, df["id"], materialize(df.filter("id % 10 = 0")), "id")


def test_prefilter_has_few_false_positives_and_avoids_shuffle(spark, as_if_huge):
    candidates_df, unmatched_df = screen_multiples_of_ten(spark, 100_000)
    assert candidates_df.filter("id % 10 = 0").count() == 10_000
    assert 86_000 < unmatched_df.count() == 100_000 - candidates_df.count()
    assert "Exchange hashpartitioning" not in physical_plan(unmatched_df)


def test_saturated_bitmap_has_no_false_negatives(spark, as_if_huge, set_options):
    set_options({PREFILTER_BYTES_CONF: "1"})
    candidates_df, unmatched_df = screen_multiples_of_ten(spark, 1_000_000)
    assert candidates_df.filter("id % 10 = 0").count() == 100_000
    assert unmatched_df.count() < 100_000


def test_handles_edge_cases_and_conflicting_column_names(spark, either_size):
    docs_df = make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {"page": lit(1), "bitmap": lit(2)}
    )
    docs_df = docs_df.withColumn("doc_id", col("doc_id").cast("int"))
    excluded_texts = ("the other", "a text without an id")
    filtered_df = exclude_rows(
        docs_df, texts_by_key(docs_df.filter(col("text").isin(*excluded_texts)))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_rows(filtered_df, "doc_id", "text") == sort_rows(
        r for r in EDGE_CASE_ROWS if r[1] not in excluded_texts
    )


def test_operators_emit_candidate_and_unmatched_rows_once(spark, as_if_huge):
    duplicate_text = make_text(100, 1)
    unique_text = make_text(100, 2)
    docs_df = make_documents(
        spark,
        [
            (None, duplicate_text),
            (2, duplicate_text),
            (2, duplicate_text),
            (3, unique_text),
            (4, None),
        ],
    )
    assert collect_rows(drop_exact_duplicates(docs_df), "doc_id") == [(2,), (3,), (4,)]
    expected = [(None, b""), (2, b""), (2, b""), (3, unique_text.encode()), (4, b"")]
    assert collect_rows(remove_repeats(docs_df), "doc_id", "kept") == sort_rows(
        expected
    )
