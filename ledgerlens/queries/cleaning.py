"""Queries that parse and clean invoice lines and maintain the ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.parsing import (
    parse_customer_id,
    parse_number,
    parse_timestamp,
)
from ledgerlens.operators.cleaning import (
    clean_lines,
    clean_lines_lenient,
    parse_line_columns,
    with_date_format,
)
from ledgerlens.plans import ledger
from ledgerlens.sources.exports import archived_headers
from ledgerlens.sources.headers import EXACT, TOLERANT, resolve_headers
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.tables import read_table

# The date formats that ``parse_dates_by_formats`` tries, in order, unless the option overrides them.
DATE_FORMATS_OPTION = "spark.ledgerlens.dateFormats"
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy H:mm",
    "d/M/yyyy H:mm",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
)


def strip_whitespace_sql(column: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from ``column``."""
    return rf"regexp_replace({column}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


_LINE_TOTAL = (
    "round(quantity::DECIMAL(24, 4) * price::DECIMAL(14, 6), 4)::DOUBLE AS line_total"
)
_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"


def resolve_headers_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived export's headers to the standard fields, ignoring case and padding."""
    headers = archived_headers(read_table(spark, data_dir, "export_records"))
    return resolve_headers(headers, TOLERANT).drop("first_missing")


def resolve_headers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived export's headers to the standard fields by exact name."""
    headers = archived_headers(read_table(spark, data_dir, "export_records"))
    return resolve_headers(headers, EXACT).drop("file_ok")


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged line's invoice date to a timestamp, or null if it is unparseable."""
    staged = read_table(spark, data_dir, "staged_lines")
    return staged.select(
        "row_seq", parse_timestamp(staged.invoice_date).alias("invoice_ts")
    )


PARSE_INVOICE_DATES_SQL = rf"""
SELECT row_seq,
    CASE
        WHEN regexp_full_match(text,
            '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{{1,6}})?)?)?')
        THEN try_cast(CASE WHEN length(text) = 16 THEN text || ':00' ELSE text END AS TIMESTAMP)
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
        THEN try_strptime(text, '%m/%d/%Y %H:%M')
    END AS invoice_ts
FROM (SELECT row_seq, {strip_whitespace_sql("invoice_date")} AS text FROM staged_lines)
"""


def parse_dates_by_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged line's date with a list of formats, and report which one matched."""
    formats = spark.conf.get(DATE_FORMATS_OPTION, "|".join(DATE_FORMATS)).split("|")
    parsed = with_date_format(read_table(spark, data_dir, "staged_lines"), formats)
    return parsed.select("row_seq", "invoice_ts", "format_no")


_DATE_READINGS = ", ".join(
    f"if(regexp_full_match(text, '{pattern}'), try_strptime(text, '{date_format}'), NULL)"
    for pattern, date_format in [
        (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
        (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d", "%m/%d/%Y %H:%M:%S"),
        (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%m/%d/%Y %H:%M"),
        (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%d/%m/%Y %H:%M"),
        (r"\d{4}-\d\d-\d\d \d\d:\d\d", "%Y-%m-%d %H:%M"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ]
)

PARSE_DATES_BY_FORMATS_SQL = f"""
WITH dates AS (SELECT row_seq, {strip_whitespace_sql("invoice_date")} AS text FROM staged_lines),
tried AS (
    SELECT row_seq, [{_DATE_READINGS}] AS readings,
        list_position(list_transform(readings, lambda ts: ts IS NOT NULL), true) AS format_no
    FROM dates)
SELECT row_seq, readings[format_no] AS invoice_ts, format_no FROM tried
"""


def parse_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged line's quantity, price and customer id. Unparseable values become null."""
    staged = read_table(spark, data_dir, "staged_lines")
    return staged.select(
        "row_seq",
        parse_number(staged.quantity).alias("quantity"),
        parse_number(staged.price).alias("price"),
        parse_customer_id(staged.customer_id).alias("customer_id"),
    )


PARSE_LINE_NUMBERS_SQL = f"""
SELECT row_seq,
    CASE WHEN isfinite(q) THEN q END AS quantity,
    CASE WHEN isfinite(p) THEN p END AS price,
    try_cast(CASE WHEN abs(id) % 2 = 0.5 THEN trunc(id) ELSE round(id) END AS BIGINT) AS customer_id
FROM (
    SELECT row_seq,
        try_cast(regexp_extract({strip_whitespace_sql("quantity")}, {_NUMBER}) AS DOUBLE) AS q,
        try_cast(regexp_extract({strip_whitespace_sql("price")}, {_NUMBER}) AS DOUBLE) AS p,
        try_cast(regexp_extract({strip_whitespace_sql("customer_id")}, {_NUMBER}) AS DECIMAL(36, 14)) AS id
    FROM staged_lines)
"""


def clean_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged lines and keep only valid sales to known customers."""
    return clean_lines(parse_line_columns(read_table(spark, data_dir, "staged_lines")))


CLEAN_STAGED_LINES_SQL = f"""
SELECT *, {_LINE_TOTAL}
FROM (
    SELECT row_seq, coalesce({strip_whitespace_sql("invoice_no")}, 'nan') AS invoice_no, stock_code,
        description, n.quantity, invoice_ts, n.price, n.customer_id, country
    FROM staged_lines
    JOIN ({PARSE_INVOICE_DATES_SQL}) USING (row_seq)
    JOIN ({PARSE_LINE_NUMBERS_SQL}) n USING (row_seq))
WHERE invoice_no NOT LIKE 'C%' AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL
    AND quantity > 0 AND price > 0
"""


def clean_staged_lines_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged lines, preserving the raw invoice numbers and customer ids."""
    staged = read_table(spark, data_dir, "staged_lines")
    return clean_lines_lenient(parse_line_columns(staged, numeric_ids=False))


CLEAN_STAGED_LINES_LOOSE_SQL = f"""
SELECT *, {_LINE_TOTAL}
FROM (
    SELECT row_seq, invoice_no, stock_code, description, n.quantity, invoice_ts, n.price,
        s.customer_id, country
    FROM staged_lines s
    JOIN ({PARSE_INVOICE_DATES_SQL}) USING (row_seq)
    JOIN ({PARSE_LINE_NUMBERS_SQL}) n USING (row_seq))
WHERE coalesce(invoice_no, '') NOT LIKE 'C%' AND customer_id IS NOT NULL
    AND invoice_ts IS NOT NULL AND quantity > 0 AND price > 0
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's valid sales to known customers, the input to downstream analyses."""
    return clean_lines(read_table(spark, data_dir, "invoice_lines"))


CLEAN_TRANSACTIONS_SQL = f"""
SELECT *, {_LINE_TOTAL}
FROM (
    SELECT * REPLACE (coalesce({strip_whitespace_sql("invoice_no")}, 'nan') AS invoice_no)
    FROM invoice_lines)
WHERE invoice_no NOT LIKE 'C%' AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL
    AND quantity > 0 AND price > 0 AND isfinite(price)
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger lines rejected by each cleaning rule, and quarantine them."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return ledger.audit_cleaning(lines, OutputFolder.of_job(spark, "cleaning_audit"))


CLEANING_AUDIT_SQL = f"""
SELECT outcome, count(line_seq) AS n_lines
FROM (VALUES ('cancelled'), ('no_customer'), ('no_timestamp'), ('bad_quantity'), ('bad_price'),
    ('kept')) outcomes(outcome)
LEFT JOIN (
    SELECT line_seq,
        CASE
            WHEN {strip_whitespace_sql("invoice_no")} LIKE 'C%' THEN 'cancelled'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN invoice_ts IS NULL THEN 'no_timestamp'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN price IS NULL OR price <= 0 OR NOT isfinite(price) THEN 'bad_price'
            ELSE 'kept'
        END AS outcome
    FROM invoice_lines) USING (outcome)
GROUP BY outcome
"""


def upsert_line_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected lines into a stored copy of the ledger, and return it."""
    return ledger.upsert_line_updates(
        read_table(spark, data_dir, "invoice_lines"),
        read_table(spark, data_dir, "line_updates"),
        OutputFolder.of_job(spark, "upsert_line_updates"),
    )


UPSERT_LINE_UPDATES_SQL = """
SELECT *
FROM (SELECT * FROM line_updates UNION ALL BY NAME SELECT * FROM invoice_lines)
QUALIFY row_number() OVER (PARTITION BY line_seq ORDER BY batch_no DESC NULLS LAST) = 1
"""
