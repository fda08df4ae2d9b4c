"""Clean raw invoice lines into valid sales to known customers. No operator here shuffles."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    expr,
    inline,
    struct,
    when,
)

from ledgerlens.functions.numbers import round_money
from ledgerlens.functions.parsing import (
    parse_timestamp_with_format,
    parse_customer_id,
    parse_number,
    parse_timestamp,
)
from ledgerlens.functions.text import normalize_text

CANCELLATION_PREFIX = "C"

KEPT = "kept"
OUTCOMES = (
    "cancelled",
    "no_customer",
    "no_timestamp",
    "bad_quantity",
    "bad_price",
    KEPT,
)


def _is_cancelled(invoice_no: Column, prefix: str = CANCELLATION_PREFIX) -> Column:
    return invoice_no.startswith(prefix).eqNullSafe(True)


def _is_positive(column: str) -> Column:
    """Check for a finite positive value. The upper bound excludes NaN, which Spark sorts last."""
    return expr(f"{column} > 0 AND {column} < double('infinity')")


def filter_positive_lines(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Drop cancellation lines. The original sales they refer to are kept."""
    return lines.filter(~_is_cancelled(col("invoice_no"), prefix))


def drop_null_keys(lines: DataFrame) -> DataFrame:
    """Drop lines with a null customer id or invoice timestamp."""
    return lines.filter("customer_id IS NOT NULL AND invoice_ts IS NOT NULL")


def keep_positive(lines: DataFrame) -> DataFrame:
    """Keep lines whose quantity and price are finite and positive."""
    return lines.filter(_is_positive("quantity") & _is_positive("price"))


def with_line_total(lines: DataFrame) -> DataFrame:
    """Round ``line_total`` to four decimals, using quantity * price if the column is absent."""
    has_line_total = "line_total" in lines.columns
    total = col("line_total") if has_line_total else col("quantity") * col("price")
    return lines.withColumn("line_total", round_money(total))


def filter_sales(lines: DataFrame) -> DataFrame:
    """Return valid sales lines with their totals, without checking customer or timestamp."""
    return with_line_total(filter_positive_lines(keep_positive(lines)))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Filter typed lines to valid sales to known customers and add line totals.

    Invoice numbers are trimmed, and missing ones become the string ``nan``. Lines are not
    deduplicated, and other columns pass through.
    """
    normalized = lines.withColumn("invoice_no", normalize_text(col("invoice_no")))
    return filter_sales(drop_null_keys(normalized))


def clean_lines_lenient(lines: DataFrame) -> DataFrame:
    """Like ``clean_lines``, but leave invoice numbers unchanged and always recompute totals."""
    return filter_sales(drop_null_keys(lines.drop("line_total")))


def with_date_format(raw_lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Add ``invoice_ts`` and ``format_no``, the first format (1-based) to parse ``invoice_date``."""
    timestamps = array(
        *[parse_timestamp_with_format(col("invoice_date"), fmt) for fmt in formats]
    )
    match_indexes = [
        when(col("_read")[i].isNotNull(), i + 1) for i in range(len(formats))
    ]
    format_no = coalesce(*match_indexes)
    new_columns = {"invoice_ts": element_at("_read", format_no), "format_no": format_no}
    return (
        raw_lines.withColumn("_read", timestamps).withColumns(new_columns).drop("_read")
    )


def parse_line_columns(
    raw_lines: DataFrame, numeric_ids: bool = True, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse numeric columns ingested as strings, and ``invoice_date`` into ``invoice_ts``.

    If ``numeric_ids`` is false, the customer id stays a string to preserve ids like ``WALKIN-17``.
    """
    parse_date = partial(parse_timestamp, formats=date_formats)
    parsers = {
        "invoice_date": parse_date,
        "quantity": parse_number,
        "price": parse_number,
    }
    if numeric_ids:
        parsers["customer_id"] = parse_customer_id
    if "line_total" in raw_lines.columns:
        parsers["line_total"] = parse_number
    parsed = raw_lines.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )
    passthrough_columns = [name for name in raw_lines.columns if name not in parsers]
    # ``inline`` blocks predicate pushdown. With a plain projection, each cleaning filter would be
    # pushed down and parse its column again.
    typed = parsed.select(*passthrough_columns, inline(array(struct(*parsers))))
    return typed.select(*raw_lines.columns).withColumnRenamed(
        "invoice_date", "invoice_ts"
    )


def with_outcome(lines: DataFrame) -> DataFrame:
    """Add ``outcome``: the first ``clean_lines`` rule that rejects the line, or ``kept``."""
    outcome = (
        when(_is_cancelled(normalize_text(col("invoice_no"))), "cancelled")
        .when(col("customer_id").isNull(), "no_customer")
        .when(col("invoice_ts").isNull(), "no_timestamp")
        .when(~_is_positive("quantity").eqNullSafe(True), "bad_quantity")
        .when(~_is_positive("price").eqNullSafe(True), "bad_price")
        .otherwise(KEPT)
    )
    return lines.withColumn("outcome", outcome)
