"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored slot by slot, one bit per language, so the AND of an n-gram's slots is a bitmask of all the
languages that contain it. The predicted language is the one with the most hits after correcting
for each filter's expected false positives.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode

from ledgerlens.errors import AnalysisError
from ledgerlens.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    value_counts,
    rolling_hashes,
)
from ledgerlens.llm.bitsets import collect_bitset, slot_column, slots
from ledgerlens.llm.documents import (
    map_slices,
    repartition_if_small,
    text_bytes,
    texts_by_id,
)
from ledgerlens.scratch import Spool
from ledgerlens.session import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class FilterSettings:
    """N-gram order, Bloom filter parameters and n-gram frequency thresholds.

    In a large corpus, texts often quote other languages, so occurrence alone is not enough. An
    n-gram is added to a language's filter if its relative frequency is at least ``min_rate``, and
    at least ``min_share`` times its highest relative frequency in any language. Both thresholds are
    independent of corpus size.
    """

    order: int = 4
    slot_bits: int = 21
    n_probes: int = 2
    min_rate: float = 1e-6
    min_share: float = 0.25


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters in which ``masks[slot]`` holds one bit per language.

    ``languages`` is sorted by amount of training text, largest first.
    """

    languages: list[str]
    masks: np.ndarray
    settings: FilterSettings

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        n_set_bits = _popcounts(self.masks, np.zeros(len(self.masks), np.int64), 1)[0]
        return (
            n_set_bits[: len(self.languages)] / len(self.masks)
        ) ** self.settings.n_probes

    def languages_containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the language bitmask for each n-gram."""
        masks = np.full((len(ngrams), self.masks.shape[1]), 0xFF, np.uint8)
        for probe in range(self.settings.n_probes):
            masks &= self.masks.take(
                slots(ngrams, probe, self.settings.slot_bits), axis=0
            )
        return masks


def fit_language_filters(
    labelled: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all ``text`` with a non-null ``lang``.

    Uses ``2 ** slot_bits`` bits per language and raises ``AnalysisError`` above 256 languages.
    Duplicate rows are counted separately. Languages whose texts contain no letters are skipped.
    """
    with Spool(_count_ngrams(labelled, settings.order)) as counts:
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        ranked = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(ranked) > MAX_LANGUAGES:
            raise AnalysisError(f"The column lang has more than {MAX_LANGUAGES} values")
        indexed_rows = [(i, *row) for i, row in enumerate(ranked)]
        languages = create_local_df(
            labelled.sparkSession, indexed_rows, "no int, lang string, total long"
        )
        rate = col("n") / col("total")
        frequent_ngrams = (
            counts.join(broadcast(languages), "lang")
            .filter(rate >= settings.min_rate)
            .withColumn("share", rate / F.max(rate).over(Window.partitionBy("ngram")))
            .filter(col("share") >= settings.min_share)
        )
        mask_bytes = max(-(-len(ranked) // 8), 1)
        slot = explode(slot_column(col("ngram"), settings.n_probes, settings.slot_bits))
        bit = col("slot") * (8 * mask_bytes) + col("no")
        bits = frequent_ngrams.select("no", slot.alias("slot")).select(bit.alias("bit"))
        masks = collect_bitset(bits, 8 * mask_bytes << settings.slot_bits).reshape(
            -1, mask_bytes
        )
    return LanguageFilters([row.lang for row in ranked], masks, settings)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, in one pass without a shuffle.

    ``score`` is the predicted language's share of all corrected hits, or 0 if there are none. Ties
    go to the language with more training text. Null texts and texts without letters are labelled
    ``und`` with score 0, as are all texts if the filters contain no languages.

    Texts are never truncated. Duplicate rows and rows with null ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    fp_rates = filters.false_positive_rates()
    labels = pa.array([UNDETERMINED, *filters.languages])
    is_letter = _build_letter_table()

    def predict_batch(batch: pa.RecordBatch) -> dict:
        ngrams, row_indices = _extract_ngrams(
            batch["text"].to_pylist(), filters.settings.order, is_letter
        )
        n_ngrams = np.bincount(row_indices, minlength=len(batch))[:, None]
        hits = _popcounts(filters.languages_containing(ngrams), row_indices, len(batch))
        excess_hits = np.maximum(hits[:, : len(fp_rates)] - fp_rates * n_ngrams, 0)
        corrected_hits = excess_hits / np.maximum(1 - fp_rates, 1e-9)
        label_indices = np.hstack(
            [np.where(n_ngrams > 0, -1, 1), corrected_hits]
        ).argmax(axis=1)
        score = corrected_hits.max(axis=1, initial=0) / np.maximum(
            corrected_hits.sum(axis=1), 1e-9
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(label_indices),
            "score": score,
        }

    return map_slices(
        texts_by_id(docs), predict_batch, "doc_id long, lang_pred string, score double"
    )


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count occurrences per ``lang`` and ``ngram``, pre-aggregating within each slice."""
    is_letter = _build_letter_table()

    def count_ngrams(batch: pa.RecordBatch) -> dict:
        ngrams, row_indices = _extract_ngrams(
            batch["text"].to_pylist(), order, is_letter
        )
        labels = batch["lang"].dictionary_encode()
        label_indices = labels.indices.to_numpy()[row_indices]
        unique_ngrams, counts = zip(
            *(
                value_counts(ngrams[label_indices == i])
                for i in range(len(labels.dictionary))
            )
        )
        return {
            "lang": labels.dictionary.take(
                offsets_to_row_indices(sizes_to_offsets([len(part) for part in counts]))
            ),
            "ngram": np.concatenate(unique_ngrams).view(np.int64),
            "n": np.concatenate(counts),
        }

    lang = labelled["lang"].cast("string")
    texts = labelled.filter(lang.isNotNull()).select(
        lang.alias("lang"), text_bytes(labelled).alias("text")
    )
    partial_counts = map_slices(
        repartition_if_small(texts),
        count_ngrams,
        "lang string, ngram long, n long",
        1 << 20,
    )
    return partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _extract_ngrams(
    texts: list[bytes], order: int, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of the lower-cased letters and the source text index of each.

    Each run of non-letters is treated as one space. Texts are padded so that even a single letter
    produces n-grams. A text without letters produces none.
    """
    padded = [
        f" {text.decode(errors='replace').lower()}{' ' * order}" for text in texts
    ]
    offsets = sizes_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    letter_mask = is_letter.take(code_points)
    starts_ngram = letter_mask | np.roll(letter_mask, -1)
    keep_mask = starts_ngram.copy()
    keep_mask[offsets[1:, None] - np.arange(1, order + 1)] = True
    ngrams = rolling_hashes(
        (code_points * letter_mask)[keep_mask].astype(np.uint64), order
    )
    n_ngrams = np.add.reduceat(starts_ngram, offsets[:-1], dtype=np.int64)
    return ngrams[starts_ngram[keep_mask][: len(ngrams)]], offsets_to_row_indices(
        sizes_to_offsets(n_ngrams)
    )


def _popcounts(masks: np.ndarray, row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row and bit position, count the row's masks that have that bit set."""
    histograms = (
        np.bincount(256 * row_indices + byte, minlength=256 * n_rows)
        for byte in masks.T
    )
    return np.hstack(
        [histogram.reshape(n_rows, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
