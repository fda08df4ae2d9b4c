"""License detection using a positional inverted index of rare template terms.

The first pass computes the document frequency and IDF weight of each template term. The index maps
the highest-weighted terms to their template and position. The second pass looks up each document's
terms in the index, where every posting gives a candidate start offset for its template. The other
template terms are then compared with the document at that offset. A notice is reported if the
weighted score reaches the threshold and every mandatory phrase matches contiguously.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from ledgerlens.errors import AnalysisError
from ledgerlens.llm.arrays import find_sorted_indices, value_counts
from ledgerlens.llm.documents import map_slices, texts_by_id
from ledgerlens.llm.license_templates import TEMPLATES, LicenseTemplate
from ledgerlens.llm.words import PUNCTUATION_SPLIT_TABLE, HashedWords, split_words

_NOTICES_SCHEMA = (
    "doc_id long, n_words long, "
    "notices array<struct<word: long, label: string, base: boolean, score: double>>"
)


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template with its term ids, normalized IDF weights and mandatory phrase ranges."""

    template: LicenseTemplate
    terms: np.ndarray
    shares: np.ndarray
    phrases: list[range]

    def rare_positions(self, min_score: float) -> np.ndarray:
        """Return the top-weighted positions, one of which must match to reach ``min_score``."""
        by_weight = np.argsort(-self.shares, kind="stable")
        n_needed = (
            np.searchsorted(self.shares[by_weight].cumsum(), 1 - min_score + 1e-9) + 1
        )
        return by_weight[:n_needed]


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``notices`` of each row, in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Matching is
    ASCII case-insensitive. Each notice contains ``word`` (the start of its first mandatory phrase),
    its template's ``label`` and ``base``, and ``score`` (the fraction of template weight matched
    within ``slack`` words of the expected position). Null and empty texts have no notices.
    """
    template_words = split_words(
        [template.notice.encode() for template in templates], PUNCTUATION_SPLIT_TABLE
    )
    vocabulary, terms = np.unique(template_words.hashes, return_inverse=True)
    phrases = [_mandatory_phrase_ranges(template) for template in templates]
    texts = texts_by_id(docs)
    idf = _inverse_document_frequencies(texts, vocabulary)
    entries = [
        _IndexedTemplate(
            template, term_ids, idf[term_ids] / idf[term_ids].sum(), phrase_ranges
        )
        for template, term_ids, phrase_ranges in zip(
            templates, np.split(terms, template_words.bounds[1:]), phrases
        )
    ]
    postings: dict[int, list[tuple[int, int]]] = {}
    for entry_idx, entry in enumerate(entries):
        for position in entry.rare_positions(min_score):
            postings.setdefault(entry.terms[position], []).append((entry_idx, position))

    def match_notices(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
        text_terms = find_sorted_indices(vocabulary, words.hashes)
        best_scores: list[dict] = [{} for _ in range(len(batch))]
        for entry_idx, (doc_indices, starts) in _find_candidate_alignments(
            words, text_terms, postings
        ).items():
            entry = entries[entry_idx]
            for row, word_offset, score in _verify_alignments(
                entry, words, text_terms, doc_indices, starts, slack
            ):
                notice = (word_offset, entry.template.label, entry.template.base)
                if score >= best_scores[row].get(notice, min_score):
                    best_scores[row][notice] = score
        notices = [
            sorted((*notice, score) for notice, score in row.items())
            for row in best_scores
        ]
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "notices": notices}

    return map_slices(texts, match_notices, _NOTICES_SCHEMA)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Summarize the ``find_notices`` results for each row.

    ``n_base`` is the number of base phrase matches. ``first_word`` and ``last_word`` are their
    minimum and maximum start offsets, or null if there are none. ``base_labels`` and ``labels`` are
    the sorted, comma-separated distinct labels of the base phrases and of all notices. ``score`` is
    the highest notice score, or 0 if there are no notices.

    Null texts have no words, and long texts are not truncated. Duplicate rows and null ids are
    preserved, extra columns are ignored, and empty input produces no rows.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    notices_df = find_notices(docs, templates)
    return notices_df.withColumn(
        "base", F.filter("notices", lambda notice: notice["base"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def _mandatory_phrase_ranges(template: LicenseTemplate) -> list[range]:
    """Return the range of word positions for each mandatory phrase."""
    parts = re.split(rb"[\[\]]", template.notice.encode())
    bounds = split_words(parts, PUNCTUATION_SPLIT_TABLE).bounds
    phrases = [range(start, end) for start, end in zip(bounds[1::2], bounds[2::2])]
    if not phrases or not all(phrases):
        raise AnalysisError(
            f"The template for {template.label} needs a phrase in brackets"
        )
    return phrases


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary term across all documents."""
    total_docs_idx = len(vocabulary)

    def count_documents(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
        terms = find_sorted_indices(vocabulary, words.hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        term_doc_pairs, _ = value_counts(
            terms[in_vocab] * len(batch) + words.text_of(in_vocab)
        )
        term, n = value_counts(term_doc_pairs // len(batch))
        return {"term": np.append(term, total_docs_idx), "n": np.append(n, len(batch))}

    totals = (
        map_slices(texts, count_documents, "term long, n long").groupBy("term").sum("n")
    )
    counts = np.zeros(len(vocabulary) + 1)
    for term, n in totals.collect():
        counts[term] = n
    return 1 + np.log((1 + counts[total_docs_idx]) / (1 + counts[:total_docs_idx]))


def _find_candidate_alignments(
    words: HashedWords, terms: np.ndarray, postings: dict
) -> dict[int, np.ndarray]:
    """Return the distinct (document, start) candidates per template from rare-term postings."""
    rare_positions = np.flatnonzero(np.isin(terms, list(postings)))
    candidates: dict[int, list] = {}
    for term in np.unique(terms[rare_positions]):
        offsets = rare_positions[terms[rare_positions] == term]
        for entry_idx, position in postings[term]:
            candidates.setdefault(entry_idx, []).append(
                [words.text_of(offsets), offsets - position]
            )
    return {
        entry_idx: np.unique(np.hstack(parts), axis=1)
        for entry_idx, parts in candidates.items()
    }


def _verify_alignments(
    entry: _IndexedTemplate,
    words: HashedWords,
    terms: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    slack: int,
) -> Iterator[tuple[int, int, float]]:
    """Return (document, first phrase offset, score) for alignments with all mandatory phrases."""
    shifts = np.array(sorted(range(-slack, slack + 1), key=abs))
    doc_starts = words.bounds[doc_indices]
    doc_ends = words.bounds[doc_indices + 1]

    def match_term(position: int) -> np.ndarray:
        offsets = starts + position + shifts[:, None]
        in_bounds = (offsets >= doc_starts) & (offsets < doc_ends)
        return in_bounds & (terms.take(offsets, mode="clip") == entry.terms[position])

    term_matches = np.stack(
        [match_term(position) for position in range(len(entry.terms))]
    )
    scores = np.round(entry.shares @ term_matches.any(axis=1), 9)
    phrase_matches = np.stack(
        [term_matches[phrase].all(axis=0) for phrase in entry.phrases]
    )
    word_offsets = (
        starts
        - doc_starts
        + entry.phrases[0].start
        + shifts[phrase_matches[0].argmax(axis=0)]
    )
    is_match = phrase_matches.any(axis=1).all(axis=0)
    return zip(
        doc_indices[is_match].tolist(),
        word_offsets[is_match].tolist(),
        scores[is_match].tolist(),
    )
