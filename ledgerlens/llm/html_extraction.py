"""Main text extraction from web pages, using a decision tree to classify each text block."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ledgerlens.llm.arrays import from_list_array, to_list_array
from ledgerlens.llm.decision_tree import Tree, fit_tree
from ledgerlens.llm.documents import map_slices, repartition_if_small, text_bytes
from ledgerlens.llm.html_blocks import FEATURES, extract_text_blocks


def fit_block_classifier(
    examples: DataFrame,
    max_blocks: int = 200_000,
    max_depth: int = 10,
    min_leaf: int = 5,
) -> Tree:
    """Train a decision tree on pages with ``html`` and ``main_text`` (one block per line).

    Block features are computed on the executors. Training uses at most ``max_blocks`` blocks,
    sampled by hash. Examples with a null in either column are ignored. If no examples remain, the
    tree classifies every block as main text.
    """

    def label_blocks(batch: pa.RecordBatch) -> dict:
        blocks, features = _extract_batch_blocks(batch)
        main_lines = [
            set(main_text.split("\n")) for main_text in batch["main_text"].to_pylist()
        ]
        return {
            "block": [block for page in blocks for block in page],
            "features": to_list_array(
                features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
            ),
            "is_main": [
                block in lines
                for page, lines in zip(blocks, main_lines)
                for block in page
            ],
        }

    valid_examples = examples.dropna(subset=["html", "main_text"])
    pages = valid_examples.select(
        text_bytes(valid_examples, "html").alias("text"), "main_text"
    )
    labelled = map_slices(
        pages, label_blocks, "block string, features array<double>, is_main boolean"
    )
    sample = (
        labelled.orderBy(xxhash64("block", "features")).limit(max_blocks).drop("block")
    )
    table = sample.toArrow()
    feature_matrix = from_list_array(table["features"])[0].reshape(-1, len(FEATURES))
    return fit_tree(feature_matrix, table["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null, empty or boilerplate-only pages yield an empty string.
    Malformed markup is parsed on a best-effort basis. Extraction requires no shuffle.

    Pages are never truncated. Duplicate rows and rows with null ids or URLs are preserved, other
    columns are ignored, and empty input returns no rows.
    """

    def extract(batch: pa.RecordBatch) -> dict:
        blocks, features = _extract_batch_blocks(batch)
        is_main = iter(classifier.predict(features).tolist())
        texts = [
            "\n".join([block for block in page if next(is_main)]) for page in blocks
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    html = text_bytes(pages, "html").alias("text")
    inputs = pages.select(
        pages["page_id"].cast("long"), pages["url"].cast("string"), html
    )
    return map_slices(
        repartition_if_small(inputs),
        extract,
        "page_id long, url string, text string",
        2 << 20,
    )


def _extract_batch_blocks(
    batch: pa.RecordBatch,
) -> tuple[tuple[list[str], ...], np.ndarray]:
    """Return the text blocks of each page and a single feature matrix for the whole batch."""
    pages = (
        extract_text_blocks(html.decode("utf-8-sig", "replace"))
        for html in batch["text"].to_pylist()
    )
    blocks, features = zip(*pages)
    return blocks, np.concatenate(features)
