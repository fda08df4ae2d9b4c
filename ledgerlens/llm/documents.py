"""How the operators read a table of documents, and how their decisions return to it."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_if,
    lit,
    min_by,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.arrays import sizes_to_offsets, run_offsets
from ledgerlens.llm.screens import Screened, prefilter_by_key
from ledgerlens.scratch import Materialized, Spool, broadcast_if_small, materialize

Kernel = Callable[[pa.RecordBatch], Mapping[str, Any]]

ROW_KEY = "row_key struct<doc_id: bigint, text_hash: bigint>"

_SLICE_BYTES = 1 << 19
_SMALLEST_SPLIT = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(docs: DataFrame, column: str = "text") -> Column:
    """The text in UTF-8, empty for null."""
    return coalesce(docs[column].cast("string"), lit("")).cast("binary")


def row_key(docs: DataFrame) -> Column:
    """What tells rows apart even if their ids are null or repeated. It is never null."""
    text_hash = xxhash64(text_bytes(docs))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the bytes of ``text``."""
    doc_id = docs["doc_id"].cast("long")
    return repartition_if_small(
        docs.select(doc_id.alias("doc_id"), text_bytes(docs).alias("text"))
    )


def texts_by_key(docs: DataFrame) -> DataFrame:
    """``row_key`` and the bytes of ``text``."""
    return docs.select(row_key(docs).alias("row_key"), text_bytes(docs).alias("text"))


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Deal a table over all cores if it is too small to be read in that many splits."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return frame.repartition(cores) if size < cores * _SMALLEST_SPLIT else frame


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Hand texts to Python 4 MB at a time, unless the session has chosen a size itself.

    Spark's default of 64 MB is held several times over, outside the heap, by every worker.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``text`` exceeds ``slice_bytes`` by one text at most."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        bounds = run_offsets(offsets // slice_bytes)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def map_slices(
    frame: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = _SLICE_BYTES
) -> DataFrame:
    """Apply ``kernel``, which returns the columns of ``schema`` by name, to every slice."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(kernel(batch), arrow_schema)
        pa.default_memory_pool().release_unused()

    apply.__name__ = kernel.__name__
    limit_arrow_batch_size(frame.sparkSession)
    return frame.mapInArrow(apply, struct)


def checkpoint_and_free_shuffles(frame: DataFrame) -> Spool:
    """Write ``frame``, and have Spark free its shuffles now instead of at some later collection."""
    conf = frame.sparkSession.conf
    earlier = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return Spool(frame)
    finally:
        conf.set(_SHUFFLE_CLEANUP, earlier)


def materialize_lookup(narrow: DataFrame) -> DataFrame:
    """``narrow`` stored and counted, as the side of a join in which a key may be hot.

    Few rows are broadcast. Otherwise Spark splits the hot partitions of the join, which it cannot
    do while one side is still the output of an aggregate.
    """
    return broadcast_if_small(materialize(narrow))


def prefilter_by_id(
    frame: DataFrame, keyed: Materialized, id_column: str = "doc_id"
) -> Screened:
    """The rows whose id may be that of a ``row_key`` of ``keyed``, and the others."""
    return prefilter_by_key(
        frame, frame[id_column].cast("long"), keyed, "row_key.doc_id"
    )


def exclude_rows(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not a ``row_key`` of ``unwanted``."""
    stored = materialize(unwanted.select("row_key").distinct())
    keys, (suspects, cleared) = broadcast_if_small(stored), prefilter_by_id(
        docs, stored
    )
    return suspects.join(keys, row_key(suspects) == keys["row_key"], "left_anti").union(
        cleared
    )


def apply_dedup_decisions(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows that ``verdicts`` (``row_key`` and ``kept``, for every row) keeps.

    Of rows with the same id and text only one stays, chosen by the values of the other columns.
    """
    by_key = verdicts.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected = materialize(
        by_key.where("NOT kept OR n > 1"), n_repeated=count_if("kept")
    )
    keys, (suspects, cleared) = broadcast_if_small(affected), prefilter_by_id(
        docs, affected
    )
    same_key = row_key(suspects) == keys["row_key"]
    unaffected = suspects.join(keys, same_key, "left_anti").union(cleared)
    if not affected.stats["n_repeated"]:
        return unaffected
    repeated = suspects.join(keys, same_key & keys["kept"], "left_semi")
    packed = repeated.select(row_key(repeated).alias("key"), F.struct("*").alias("row"))
    chosen = packed.groupBy("key").agg(min_by("row", to_json("row")).alias("row"))
    return unaffected.union(chosen.select("row.*"))
