"""Trimming and normalizing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    replace,
    substring,
    when,
)

# The characters with Unicode's White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# String placeholder for a missing invoice number or SKU.
MISSING_TEXT = "nan"

_REPLACEMENT_CHARACTER = "\ufffd"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Fast path: nearly all values start and end in visible ASCII, and checking is much cheaper
    # than trimming.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_text(text: Column, trim: bool = True) -> Column:
    """Cast to string, strip whitespace if ``trim`` is set, and fill nulls with ``MISSING_TEXT``."""
    text = text.cast("string")
    return coalesce(strip(text) if trim else text, lit(MISSING_TEXT))


def drop_invalid_utf8(line: Column) -> Column:
    """Remove invalid UTF-8 bytes from a single line of text.

    Spark replaces invalid bytes with U+FFFD markers, which are then removed. To preserve any U+FFFD
    already in the input, it is temporarily swapped for a line feed, which cannot occur in a line.
    """
    marker = lit(_REPLACEMENT_CHARACTER)
    placeholder = lit("\n")
    marked = make_valid_utf8(replace(line, marker, placeholder))
    repaired = replace(replace(marked, marker), placeholder, marker)
    return when(is_valid_utf8(line), line).otherwise(repaired)
