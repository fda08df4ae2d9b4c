"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. The four filter stages preserve all columns of ``docs``, regardless of
name. Null text is treated as empty, and rows with a null id are processed like any other. Empty
input produces empty output. The two deduplication stages keep one copy of duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ledgerlens.llm.decontamination import drop_contaminated
from ledgerlens.llm.exact_dedup import drop_exact_duplicates
from ledgerlens.llm.jaccard_join import drop_near_duplicates
from ledgerlens.llm.pieces import PieceModel, encode_pieces
from ledgerlens.llm.toxicity import drop_toxic, fit_toxicity_from_labels
from ledgerlens.scratch import Spool
from ledgerlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``.

    A document scoring exactly 0.3 is dropped. Null and empty texts contain no toxic words, and null
    labels are ignored.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_from_labels(corpus, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id.

    Null and empty texts form one group. A row with a null id is kept only if all ids in its group
    are null.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at a shingle similarity threshold of 0.8 and keep the smallest id of each.

    Texts without words never match and are kept. A row with a null id is kept only if all ids in
    its cluster are null.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item.

    Null and empty texts never match. Rows that share an id are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning ``doc_id``, ``n_tokens``, ``ids`` and decoded ``text``.

    Each input row produces one output row. Null and empty texts have no token ids, and other
    columns are dropped.
    """
    encoded = encode_pieces(docs, PieceModel.load(), with_decoded=True)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", col("decoded").alias("text"))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    previous_spool = None
    for _, stage in PIPELINE_STAGES:
        spool = Spool(stage(spark, docs, sf_dir))
        if previous_spool:
            previous_spool.release()
        docs, previous_spool = spool.frame, spool
    return docs
