"""Helpers for building small synthetic document DataFrames."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key digest shard kept score n count node root seed anchor spans start ids item_id "
    "lang_pred n_words keep_id component_id toxic key row"
).split()

# Nulls, empty and blank text, non-ASCII text, control characters, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n "),
    (904, "1234 ... !!!"),
    (905, "Ünïcödé 日本語のテキスト 🙂 \x00 tail"),
    (906, "a row that comes twice"),
    (906, "a row that comes twice"),
    (907, "one of two texts with the same id"),
    (907, "the other"),
    (None, "a text without an id"),
    (None, None),
]


def make_text(n_words: int, seed: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_words(text: str, positions) -> str:
    """Return ``text`` with the words at ``positions`` altered by appending an "x"."""
    words = text.split(" ")
    for pos in positions:
        words[pos] += "x"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra, conflicting column names."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
