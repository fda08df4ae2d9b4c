"""Schemas and a reader for input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_LINE_FIELDS = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_ts timestamp_ntz, price double, customer_id bigint, country string"
)

SCHEMAS = {
    "invoice_lines": f"line_seq bigint, {_LINE_FIELDS}",
    "line_updates": f"line_seq bigint, batch_no int, {_LINE_FIELDS}",
    "staged_lines": (
        "row_seq bigint, invoice_no string, stock_code string, description string, "
        "quantity string, invoice_date string, price string, customer_id string, country string"
    ),
    "export_records": "file_name string, line_no bigint, raw_bytes binary",
    "customer_groups": "customerid bigint, scheme string, label int",
    "outside_scores": "customerid bigint, if_score double, ae_mse double",
    "network_weights": "tensor string, n_rows int, n_cols int, weights array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``, using its declared schema, if any, to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
