"""Build invoice lines from a warehouse's normalized order, line item and product tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when

from ledgerlens.operators.cleaning import CANCELLATION_PREFIX


def order_items(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Return the line items for each ``order_key``, dropping those with no matching product.

    Returned items are marked as cancellations.
    """
    prefix = when(col("l_returnflag") == "R", CANCELLATION_PREFIX).otherwise("")
    quantity = col("l_quantity")
    return lineitem.join(part, col("l_partkey") == col("p_partkey")).select(
        col("l_orderkey").alias("order_key"),
        concat(prefix, col("l_orderkey").cast("string")).alias("invoice_no"),
        col("l_partkey").cast("string").alias("stock_code"),
        when(quantity < 2.0**63, quantity.try_cast("bigint")).alias("quantity"),
        col("p_retailprice").cast("double").alias("price"),
    )


def order_headers(orders: DataFrame) -> DataFrame:
    """Return each order's customer and timestamp. Join to ``order_items`` to get invoice lines."""
    return orders.select(
        col("o_orderkey").alias("order_key"),
        col("o_orderdate").cast("timestamp_ntz").alias("invoice_ts"),
        col("o_custkey").cast("bigint").alias("customer_id"),
    )
