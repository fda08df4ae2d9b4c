"""Format-preserving pseudonymization of PII.

Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses and dates are validated,
then mapped to valid values of the same format by a keyed Feistel network. Email local parts and
access tokens are permuted within their character classes. The mapping is one-to-one and consistent
across documents, and requires no lookup table or shuffle.

The output is pseudonymized, not anonymized: anyone with the key can reverse it, and value
frequencies are preserved. Names and postal addresses are not detected.
"""

import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.errors import AnalysisError
from ledgerlens.llm.documents import map_slices, texts_by_id
from ledgerlens.llm.feistel import FeistelCipher
from ledgerlens.llm.pii_formats import FORMATS

PII_KINDS = tuple(FORMATS)

_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"

# Every format matches within one line and contains a digit, "@" or "AKIA", so skip other lines.
_CANDIDATE_LINE_TAIL = re.compile(r"[0-9@K](?:(?<!K)|(?<=AK)IA).*")
_UNMATCHED_RUN = re.compile(rb"\x00+")


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace PII in each row, returning ``doc_id``, the new ``text`` and the pseudonym ``spans``.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Values that fail
    validation, such as a wrong check digit or February 30, are left unchanged. Null texts become
    empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.

    Long texts are not truncated. Duplicate rows and null ids are preserved, extra columns are
    ignored, and empty input produces no rows.
    """
    return _rewrite_documents(docs, FeistelCipher(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse ``pseudonymize``. Date values are restored, but their zero padding may differ."""
    return _rewrite_documents(docs, FeistelCipher(key, inverse=True), kinds)


def _rewrite_documents(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if not cipher.key:
        raise AnalysisError("Pseudonyms need a key")
    if unknown := sorted(set(kinds) - set(PII_KINDS)):
        raise AnalysisError(
            f"Unknown kinds {unknown}; expected some of {list(PII_KINDS)}"
        )

    def rewrite_texts(batch: pa.RecordBatch) -> dict:
        texts = (text.decode(errors="replace") for text in batch["text"].to_pylist())
        rewritten, spans = zip(*(rewrite_text(text, cipher, kinds) for text in texts))
        return {"doc_id": batch["doc_id"], "text": rewritten, "spans": spans}

    return map_slices(texts_by_id(docs), rewrite_texts, _SCHEMA)


def rewrite_text(
    text: str, cipher: FeistelCipher, kinds: Collection[str] = PII_KINDS
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace PII in one text and return the result with its pseudonym spans."""
    parts, spans, cursor, length_delta = [], [], 0, 0
    for line_tail in _CANDIDATE_LINE_TAIL.finditer(text):
        offset = text.rfind("\n", 0, line_tail.start()) + 1
        for start, end, kind, pseudonym in _find_replacements(
            text[offset : line_tail.end()], cipher, kinds
        ):
            parts += [text[cursor : offset + start], pseudonym]
            output_start = offset + start + length_delta
            spans.append((kind, output_start, output_start + len(pseudonym)))
            cursor = offset + end
            length_delta = length_delta + len(pseudonym) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _find_replacements(
    line: str, cipher: FeistelCipher, kinds: Collection[str]
) -> list[tuple]:
    """Return sorted (start, end, kind, pseudonym) tuples for the valid PII values in a line."""
    replacements = []
    matched_mask = bytearray(len(line))
    for kind, (pattern, rewriter) in FORMATS.items():
        for match in re.finditer(pattern, line) if kind in kinds else ():
            value_span = match.span(match.lastindex or 0)
            for start, end in [
                run.span() for run in _UNMATCHED_RUN.finditer(matched_mask, *value_span)
            ]:
                replaceable = kind == "secret" or (start, end) == value_span
                if replaceable and (pseudonym := rewriter(line[start:end], cipher)):
                    matched_mask[start:end] = b"\1" * (end - start)
                    replacements.append((start, end, kind, pseudonym))
    return sorted(replacements)
