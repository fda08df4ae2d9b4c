"""Bitmap prefiltering for joins in which only a minority of rows match.

When there are too many join keys to broadcast, they are hashed into a size-limited bitmap that is
broadcast instead. A row whose bit is unset cannot match and skips the shuffle. The bitmap is only a
prefilter, so saturation lets more false positives into the shuffle without affecting correctness.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from ledgerlens.scratch import Materialized, materialize
from ledgerlens.session import broadcast_rows

PREFILTER_BYTES_CONF = "spark.ledgerlens.screenBytes"

_DEFAULT_PREFILTER_BYTES = 64 << 20
_BYTES_PER_KEY = 4
# Size of the bitmaps returned by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096


class Screened(NamedTuple):
    """Candidate rows that may match (``suspects``) and rows that cannot match (``cleared``)."""

    suspects: DataFrame
    cleared: DataFrame


def prefilter_by_key(
    df: DataFrame, key: Column, build_side: Materialized, build_key: str
) -> Screened:
    """Split ``df`` by whether ``key`` may match ``build_key``. Both keys must have the same type.

    Matching is null-safe. The false positive rate is about 1 in 32 until the bitmap reaches its
    size limit. If ``build_side`` is small enough to broadcast, no bitmap is built and all rows are
    candidates.
    """
    spark = df.sparkSession
    if build_side.n_rows <= broadcast_rows(spark):
        return Screened(df, df.limit(0))
    max_bytes = int(spark.conf.get(PREFILTER_BYTES_CONF, str(_DEFAULT_PREFILTER_BYTES)))
    n_pages = max(min(build_side.n_rows * _BYTES_PER_KEY, max_bytes) // _PAGE_BYTES, 1)

    def hash_to_page_and_bit(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        return shiftrightunsigned(hashed, 32) % n_pages, hashed.bitwiseAND(
            8 * _PAGE_BYTES - 1
        )

    page, bit = hash_to_page_and_bit(col(build_key))
    bitmap = bitmap_construct_agg(bit).alias("bitmap")
    pages = broadcast(
        materialize(build_side.frame.groupBy(page.alias("page")).agg(bitmap)).frame
    )
    page, bit = hash_to_page_and_bit(key)
    byte = substring(pages["bitmap"], (shiftright(bit, 3) + 1).cast("int"), lit(1))
    is_set = getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    join_condition = (page == pages["page"]) & is_set
    return Screened(
        df.join(pages, join_condition, "left_semi"),
        df.join(pages, join_condition, "left_anti"),
    )
