"""Prune table scans to the keys present in a micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerlens.operators.ordering import running_totals
from ledgerlens.scratch import broadcast_if_small, materialize

_MAX_RANGES = 32


class BatchKeyRanges:
    """Filters tables to a batch's distinct values in a non-null key column.

    The keys are covered by up to 32 range predicates. These are pushed down to the Parquet scan,
    which skips non-matching row groups and pages if the table is sorted by the key. A semi join
    then keeps only the exact matches.
    """

    def __init__(self, batch_df: DataFrame, key: str):
        self._column = key
        self._values = materialize(batch_df.select(key).distinct())
        ranked_keys = running_totals(
            self._values.frame, [key], n_rows=self._values.n_rows
        )
        bins = ranked_keys.groupBy(
            expr(f"(position - 1) * {_MAX_RANGES} DIV group_size")
        )
        ranges = bins.agg(F.min(key), F.max(key)).collect()
        self._in_range = _any_of(
            [col(key).between(low, high) for _, low, high in ranges]
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        return df.filter(self._in_range).join(
            broadcast_if_small(self._values), self._column, "left_semi"
        )


def _any_of(conditions: list[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
