"""Exact deduplication using a sharded cuckoo-filter index of the corpus's SHA-256 text digests.

Only digests are shuffled to the shards. A digest that misses its shard's filter is guaranteed to be
new, so its text needs no further comparison. Documents whose digests hit the filter are grouped by
digest and compared by content, so results do not rely on hash equality alone.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.cuckoo import CuckooFilter, DigestIndexShard
from ledgerlens.llm.documents import (
    checkpoint_and_free_shuffles,
    apply_dedup_decisions,
    materialize_lookup,
    row_key,
    text_bytes,
    texts_by_key,
    exclude_rows,
)
from ledgerlens.llm.screens import prefilter_by_key
from ledgerlens.scratch import Materialized, Spool, broadcast_if_small, materialize
from ledgerlens.session import create_local_df, task_count

_SHARDS = "shard int, filter binary, digests array<binary>, copies array<long>"
_FIRST_BUCKETS = 1024
_MIN_SHARD_ROWS = 1000
_BATCHES_PER_TALLY = 50


@dataclass(frozen=True)
class DigestIndex:
    """Incremental index of a corpus's digests. ``shards`` has one row per shard used so far.

    The index is immutable; each update writes a new one to the shared scratch directory. Choose
    ``n_shards`` for the eventual corpus size, at up to a million documents per shard.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, n_shards: int) -> "DigestIndex":
        return cls(create_local_df(spark, [], _SHARDS), n_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        shards = spark.read.parquet(path)
        return cls(shards, shards.schema["shard"].metadata["n_shards"])

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        self.shards.withMetadata("shard", {"n_shards": self.n_shards}).write.parquet(
            path
        )

    def insert(self, docs: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Insert ``docs`` and return the new index and each possibly duplicate ``digest``."""
        updated_shards = Spool(self._visit(docs, DigestIndexShard.insert)).frame
        hits = updated_shards.select(explode("hits").alias("digest"))
        return replace(self, shards=updated_shards.drop("hits")), hits

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index without ``docs``. A digest is removed only with its last document."""
        return replace(
            self,
            shards=Spool(self._visit(docs, DigestIndexShard.delete).drop("hits")).frame,
        )

    def probe(self, docs: DataFrame) -> DataFrame:
        """Return each ``digest`` of ``docs`` that may be indexed, reading only the filters."""

        def probe_shard(digest_counts: pa.Table, shard_state: pa.Table) -> pa.Table:
            digests = digest_counts["digest"].unique()
            if not len(shard_state):
                return pa.table({"digest": digests[:0]})
            cuckoo = CuckooFilter.from_bytes(shard_state["filter"][0].as_py())
            return pa.table(
                {"digest": digests.filter(cuckoo.may_contain(digests.to_pylist()))}
            )

        filters = self.shards.select("shard", "filter").groupBy("shard")
        return (
            self._by_shard(docs)
            .cogroup(filters)
            .applyInArrow(probe_shard, "digest binary")
        )

    def _by_shard(self, docs: DataFrame):
        """Group digest counts by shard, pre-aggregating per task to avoid skew from duplicates."""

        def count_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while chunk := list(islice(batches, _BATCHES_PER_TALLY)):
                groups = pa.Table.from_batches(chunk).group_by(
                    "digest", use_threads=False
                )
                yield from groups.aggregate([([], "count_all")]).to_batches()

        digests = docs.select(_digest(text_bytes(docs)).alias("digest"))
        digest_counts = digests.mapInArrow(
            count_digests, "digest binary, count_all long"
        )
        shard = pmod(xxhash64("digest"), lit(self.n_shards)).cast("int")
        return digest_counts.withColumn("shard", shard).groupBy("shard")

    def _visit(self, docs: DataFrame, update_fn: Callable) -> DataFrame:
        """Apply ``update_fn(shard, digests, counts)`` to each shard and return the updated shards.

        The ``hits`` column holds any digests returned by ``update_fn``.
        """
        schema = StructType.fromDDL(f"{_SHARDS}, hits array<binary>")
        arrow_schema = to_arrow_schema(schema)

        def update_shard(
            key: tuple, digest_counts: pa.Table, shard_state: pa.Table
        ) -> pa.Table:
            shard = DigestIndexShard(CuckooFilter.with_buckets(_FIRST_BUCKETS), {})
            for row in shard_state.to_pylist():
                ref_counts = dict(zip(row["digests"], row["copies"]))
                shard = DigestIndexShard(
                    CuckooFilter.from_bytes(row["filter"]), ref_counts
                )
            hits = update_fn(
                shard,
                digest_counts["digest"].to_pylist(),
                digest_counts["count_all"].to_pylist(),
            )
            row = {
                "shard": key[0].as_py(),
                "filter": shard.filter.buckets.tobytes(),
                "digests": list(shard.copies),
                "copies": list(shard.copies.values()),
                "hits": list(hits or ()),
            }
            return pa.Table.from_pylist([row], arrow_schema)

        cogrouped = self._by_shard(docs).cogroup(self.shards.groupBy("shard"))
        return cogrouped.applyInArrow(update_shard, schema)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, treating null as empty. The largest id in each group is kept.
    Duplicate rows all count toward ``group_size`` and share the same ``kept`` value. A row with a
    null id is kept only if every id in its group is null.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    groups = materialize_lookup(_find_duplicate_groups(docs).distinct())
    rows = docs.select(
        row_key(docs).alias("row_key"), sha2(text_bytes(docs), 256).alias("sha")
    )
    keep_id = coalesce("keep_id", "row_key.doc_id")
    return rows.join(groups, "row_key", "left").select(
        "row_key.doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("row_key.doc_id")).alias("kept"),
        col("sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping exactly one row with the largest id per group."""
    is_kept = col("keep_id").eqNullSafe(col("row_key.doc_id"))
    return apply_dedup_decisions(
        docs, _find_duplicate_groups(docs).withColumn("kept", is_kept)
    )


def drop_indexed_duplicates(
    new_docs: DataFrame, index: DigestIndex, corpus: DataFrame
) -> DataFrame:
    """Drop rows of ``new_docs`` whose text is already in ``corpus``, the documents in ``index``."""
    hits = materialize(index.probe(new_docs))
    duplicates = _content(new_docs, hits).join(
        _content(corpus, hits), ["digest", "text"], "left_semi"
    )
    return exclude_rows(new_docs, duplicates)


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _content(docs: DataFrame, hits: Materialized) -> DataFrame:
    """Return ``digest``, ``row_key`` and ``text`` for documents whose digest is in ``hits``."""
    texts = texts_by_key(docs).withColumn("digest", _digest(col("text")))
    candidates = prefilter_by_key(texts, texts["digest"], hits, "digest").suspects
    return candidates.join(broadcast_if_small(hits), "digest", "left_semi")


def _find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``row_key``, ``keep_id`` and ``group_size`` for rows whose digest hit the filter."""
    spark = docs.sparkSession
    n_shards = task_count(spark, docs.count(), _MIN_SHARD_ROWS)
    _, hits = DigestIndex.empty(spark, n_shards).insert(docs)
    agg_exprs = F.max("row_key.doc_id").alias("keep_id"), count("*").alias("group_size")
    with (
        checkpoint_and_free_shuffles(_content(docs, materialize(hits))) as candidates,
        checkpoint_and_free_shuffles(
            candidates.groupBy("digest", "text").agg(*agg_exprs)
        ) as groups,
    ):
        verified = candidates.join(groups, ["digest", "text"])
        return materialize(verified.select("row_key", "keep_id", "group_size")).frame
