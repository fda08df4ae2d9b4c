"""Parse strings into timestamps, numbers, ids and CSV fields. Unparseable values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from ledgerlens.errors import AnalysisError
from ledgerlens.functions.text import WHITE_SPACE

# Strings that represent a missing value in the CSV exports.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


_ISO_DATE = _full_match_pattern(
    r"((?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?)"
)
_US_DATE = _full_match_pattern(r"(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d)")
_NUMBER = _full_match_pattern(r"([+-]?(?=\.?\d)\d*+\.?\d*+(?:[eE][+-]?\d++)?)")
_PLAIN_INTEGER = r"\A\d{1,18}+(?:\.0*+)?\z"
_COMMA_AND_FIELD = r',(?:"((?:[^"]++|"")*+)"(?![^,])|([^,]*+))'
_OPEN_QUOTE = r'(?:\A|,)"(?:[^"]++|"")*+\z|\A(?:[^"]++|"")*+"(?![^,])'

# Supported date format tokens and the regex for each.
_FORMAT_FIELDS = {"yyyy": r"(?!0000)\d{4}"} | {
    letter * width: rf"\d{{{width},2}}" for letter in "MdHms" for width in (1, 2)
}


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a timezone-naive timestamp using the first of ``formats`` that succeeds.

    Defaults to ``yyyy-MM-dd[ HH:mm[:ss[.ffffff]]]`` and ``M/d/yyyy H:mm``. See
    ``parse_timestamp_with_format`` for the syntax of custom formats.
    """
    if formats:
        return coalesce(*[parse_timestamp_with_format(text, fmt) for fmt in formats])
    us_as_iso = when(
        text.rlike(_US_DATE), regexp_replace(text, _US_DATE, "$3-$1-$2 $4")
    )
    iso = when(text.contains("/"), us_as_iso).otherwise(
        _extract_or_null(text, _ISO_DATE)
    )
    return iso.try_cast("timestamp_ntz")


def parse_timestamp_with_format(text: Column, fmt: str) -> Column:
    """Parse all of ``text``, ignoring surrounding whitespace, with a format like ``d/M/yyyy H:mm``.

    ``yyyy`` matches four digits. ``M``, ``d``, ``H``, ``m`` and ``s`` match one or two, or exactly
    two when doubled. Missing time fields default to 0, and invalid dates become null. Spark's
    built-in parser is avoided because it applies the session time zone and raises on strings that
    only its legacy parser accepts.
    """
    pattern, groups = "", {}
    for token in re.findall(r"y+|M+|d+|H+|m+|s+|.", fmt):
        if token in _FORMAT_FIELDS and token[0] not in groups:
            groups[token[0]] = f"${len(groups) + 1}"
            pattern += f"({_FORMAT_FIELDS[token]})"
        elif token == "T" or not (token.isascii() and token.isalpha()):
            pattern += re.escape(token)
        else:
            raise AnalysisError(f"Cannot use {token!r} in the date format {fmt!r}")
    if not groups.keys() >= set("yMd"):
        raise AnalysisError(f"The date format {fmt!r} needs a year, a month and a day")
    iso = "{y}-{M}-{d} {H}:{m}:{s}".format_map(dict.fromkeys("Hms", "0") | groups)
    regex = _full_match_pattern(pattern)
    return when(text.rlike(regex), regexp_replace(text, regex, iso)).try_cast(
        "timestamp_ntz"
    )


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = _extract_or_null(text, _NUMBER).cast("double")
    return nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))


def parse_customer_id(text: Column) -> Column:
    """Parse a bigint id without precision loss, rounding half to even. Overflow returns null."""
    plain_id = substring_index(text, ".", 1).cast("bigint")
    rounded_id = _round_to_integer(btrim(text, lit(WHITE_SPACE)))
    return when(text.rlike(_PLAIN_INTEGER), plain_id).when(
        text.rlike(_NUMBER), rounded_id
    )


def _round_to_integer(number: Column) -> Column:
    # Casting to decimal uses every digit but rounds ties away from zero. Detect a tie by
    # comparing the input's digits with those of the rounded magnitude minus 0.5.
    half_up = number.try_cast("decimal(20,0)")
    digits = btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
    is_tie = digits == (F.abs(half_up) * 10 - 5).cast("string")
    half_even = (half_up - when(is_tie, half_up % 2).otherwise(0)).try_cast("bigint")
    # The decimal cast cannot handle near-zero values with extreme exponents.
    return when(F.abs(number.cast("double")) < 0.1, 0).otherwise(half_even)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields.

    ``from_csv`` requires a fixed schema, but the number of fields varies between files.
    In records with quotes, delimiter commas are replaced with line feeds before splitting.
    """
    delimited = regexp_replace(concat(lit(","), record), _COMMA_AND_FIELD, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(record.contains('"'), split(unquoted, "\n")).otherwise(
        split(record, ",")
    )


def has_open_quote(record: Column) -> Column:
    """Return whether a line starts or ends inside a quoted field, as in a multiline record."""
    n_quotes = octet_length(record) - octet_length(replace(record, lit('"')))
    return (n_quotes % 2 == 1) & record.rlike(_OPEN_QUOTE)


def null_if_missing(field: Column) -> Column:
    """Replace any of the ``MISSING_VALUES`` markers with null."""
    return when(~field.isin(*MISSING_VALUES), field)
