"""Predefined corpus jobs that run on a directory of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from ledgerlens.llm.decontamination import flag_contamination
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.html_examples import generate_example_pages
from ledgerlens.llm.html_extraction import extract_main_text, fit_block_classifier
from ledgerlens.llm.jaccard_join import jaccard_groups
from ledgerlens.llm.language import fit_language_filters, identify_language
from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.llm.pieces import PieceModel, encode_pieces
from ledgerlens.llm.pii import pseudonymize
from ledgerlens.llm.suffix_dedup import remove_repeats
from ledgerlens.llm.toxicity import fit_toxicity_from_labels, score_toxicity
from ledgerlens.sources.tables import read_table

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.ledgerlens.pseudonymSecret"
DEMO_SECRET = "published key, for trials only"

log = logging.getLogger(__name__)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_language(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, up to two substitutions."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document using the secret from the session config."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET)
    if secret == DEMO_SECRET:
        log.warning(
            "%s is not set, so anybody can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    pseudonymized_df = pseudonymize(
        read_table(spark, data_dir, "documents"), secret.encode()
    )
    kinds = array_join(sort_array(array_distinct("spans.kind")), ",")
    n_pseudonyms = size("spans").cast("long").alias("n_pseudonyms")
    return pseudonymized_df.select("doc_id", "text", n_pseudonyms, kinds.alias("kinds"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, PieceModel.load(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the highest id in each group as kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    classifier = fit_block_classifier(generate_example_pages(spark))
    articles = extract_main_text(read_table(spark, data_dir, "pages"), classifier)
    return articles.withColumn("n_chars", length("text").cast("long"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 400+ bytes repeated anywhere in the corpus and summarize by document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of 0.8 or more on five-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


JACCARD_JOIN_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 4, 1) + 1), lambda i: array_to_string(w[i:i + 4], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a
    JOIN (shingles JOIN sizes USING (doc_id)) b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the text and labels of a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels")
    model = fit_toxicity_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership deterministically by CRC32 of ``doc_id``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
