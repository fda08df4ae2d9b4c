"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation yields confirmed positives but no reliable negatives, so no document is assumed clean.
Words are selected by how much more frequent they are in the positives than in the whole corpus.
A linear classifier on those words is then trained for each corpus shard against the positives
(``pu_learning``), and the classifiers are averaged. Every distinct text is used exactly once,
because duplicates of a toxic text would otherwise count as evidence against its own words.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_or,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from ledgerlens.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    value_counts,
    to_list_array,
)
from ledgerlens.llm.documents import (
    ROW_KEY,
    limit_arrow_batch_size,
    materialize_lookup,
    map_slices,
    slice_batches,
    repartition_if_small,
    text_bytes,
    texts_by_key,
)
from ledgerlens.llm.pu_learning import SparseRows, fit_linear, sigmoid
from ledgerlens.llm.screens import prefilter_by_key
from ledgerlens.llm.words import split_alphanumeric_words
from ledgerlens.scratch import Materialized, broadcast_if_small, materialize

THRESHOLD = 0.3

_SLOT_BITS = 24
_PRIOR_RANGE = (1e-4, 1 - 1e-4)
_WILSON_Z = 2.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Model size limits and training hyperparameters.

    ``max_positives`` caps the positives, sampled by text hash, that are sent to every shard. A word
    qualifies as a feature if at least ``min_precision`` of the distinct texts containing it are
    estimated to be toxic. The ``max_words`` (at most 32,767) that explain most positives are used.
    """

    max_positives: int = 20_000
    max_words: int = 8192
    min_precision: float = 0.35
    shard_rows: int = 100_000
    steps: int = 300
    learning_rate: float = 0.1
    l1: float = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the words that hash to ``slots``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on positive and unlabelled documents, deduplicating each input by ``text``.

    ``prior`` is the fraction of distinct unlabelled texts that are toxic. If there are no
    positives, no unlabelled rows or no informative words, the model always predicts the prior.
    """
    prior = float(np.clip(prior, *_PRIOR_RANGE))
    log_odds = math.log(prior / (1 - prior))
    sample = _sample_positives(positives, settings.max_positives)
    texts, n_unlabelled = _deduplicate_texts(unlabelled)
    slots = np.zeros(0, np.int64)
    if sample.n_rows and n_unlabelled:
        slots = _select_toxic_features(sample, texts, n_unlabelled, prior, settings)
    if not len(slots):
        return ToxicityModel(slots, np.zeros(0), log_odds)
    positive_features = _to_sparse_matrix(
        _extract_features(sample.frame, slots).toArrow()
    )
    initial_params = np.append(np.zeros(len(slots)), log_odds)

    def train_shard(shard: pa.Table) -> pa.Table:
        hyperparams = settings.steps, settings.learning_rate, settings.l1
        params = fit_linear(
            positive_features,
            _to_sparse_matrix(shard),
            prior,
            initial_params,
            *hyperparams,
        )
        return pa.table(
            {"no": np.arange(len(params)), "part": params * len(shard) / n_unlabelled}
        )

    n_shards = math.ceil(n_unlabelled / settings.shard_rows)
    averaged_params = (
        _extract_features(texts, slots)
        .withColumn("shard", pmod(xxhash64("row_key"), lit(n_shards)))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "no long, part double")
        .groupBy("no")
        .agg(F.sum("part").alias("value"))
    )
    params = averaged_params.toArrow().sort_by("no")["value"].to_numpy()
    return ToxicityModel(slots, params[:-1], float(params[-1]))


def fit_toxicity_from_labels(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model whose positives are the ``docs`` marked 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels are used only to estimate the prior, the fraction of distinct labelled texts that
    are toxic. A text is toxic if any of its duplicates is labelled toxic. Null labels and labels
    with no matching document are ignored. All of ``docs``, labelled or not, is the unlabelled set.
    """
    label_lookup = materialize_lookup(
        labels.filter(labels["toxic"].isNotNull()).select("doc_id", "toxic")
    )
    labelled = texts_by_key(docs).select("row_key.*").join(label_lookup, "doc_id")
    text_labels = labelled.groupBy("text_hash").agg(
        bool_or(col("toxic") == 1).alias("toxic")
    )
    prior = text_labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    positive_ids = materialize(labels.filter(labels["toxic"] == 1).select("doc_id"))
    positives = docs.select("doc_id", "text").join(
        broadcast_if_small(positive_ids), "doc_id", "left_semi"
    )
    return fit_toxicity(positives, docs, prior, settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text. Null and empty texts are scored as having no features.

    Texts are never truncated. Each input row produces one output row, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns no rows.
    """
    predicted = (col("score") >= threshold).cast("int")
    texts = repartition_if_small(docs.select(docs["doc_id"].cast("long"), "text"))
    scores = texts.select("doc_id", _score(texts, model).alias("score"))
    return scores.withColumn("predicted", predicted)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, in one pass without a shuffle."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    featurize = _Featurizer(model.slots)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        margins = [
            featurize(batch["text"].to_pylist()).times(model.weights)
            for batch in batches
        ]
        return pa.array(sigmoid(np.concatenate([[], *margins]) + model.bias))

    limit_arrow_batch_size(docs.sparkSession)
    return toxicity(text_bytes(docs))


class _Featurizer:
    """Converts texts to term frequencies of the selected words, per hundred words."""

    def __init__(self, slots: np.ndarray):
        self._slots, self._column_of = slots, None

    def __call__(self, texts: list[bytes]) -> SparseRows:
        if self._column_of is None:
            self._column_of = np.zeros(1 << _SLOT_BITS, np.int16)
            self._column_of[self._slots] = np.arange(len(self._slots)) + 1
        words = split_alphanumeric_words(texts)
        columns = self._column_of.take(_slots(words.hashes))
        in_vocab = np.flatnonzero(columns)
        cell_keys, counts = value_counts(
            words.text_of(in_vocab) << 16 | columns[in_vocab] - 1
        )
        row_idx = cell_keys >> 16
        # Sublinear, length-normalized frequency: repeating a text barely changes its features, and
        # a short passage in a long text still contributes.
        values = (100 * counts / (words.counts[row_idx] + 25)) ** 0.75
        return SparseRows(row_idx, cell_keys & 0xFFFF, values, len(texts))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts, keyed only by hash, and their count.

    Duplicates are detected by hash to avoid shuffling texts that are already unique.
    """
    texts = texts_by_key(docs.withColumn("doc_id", lit(None)))
    text_hash = col("row_key.text_hash")
    duplicate_counts = texts.groupBy(text_hash.alias("hash")).agg(
        (count("*") - 1).alias("n_spare")
    )
    duplicates = materialize(
        duplicate_counts.filter("n_spare > 0"), n_spare=F.sum("n_spare")
    )
    if not duplicates.n_rows:
        return repartition_if_small(texts), docs.count()
    candidates, non_candidates = prefilter_by_key(texts, text_hash, duplicates, "hash")
    hashes = broadcast_if_small(duplicates)
    is_duplicate = text_hash == col("hash")
    unique_texts = candidates.join(hashes, is_duplicate, "left_anti").union(
        non_candidates
    )
    deduplicated = materialize(
        candidates.join(hashes, is_duplicate, "left_semi").distinct()
    ).frame
    return (
        repartition_if_small(unique_texts.union(deduplicated)),
        docs.count() - duplicates.stats["n_spare"],
    )


def _sample_positives(positives: DataFrame, max_positives: int) -> Materialized:
    """Sample the distinct texts with the lowest hashes, sorting only hashes to find the cutoff."""
    text_hash = xxhash64(text_bytes(positives))
    hashes = positives.select(text_hash.alias("hash")).distinct()
    cutoff = hashes.orderBy("hash").limit(max_positives).agg(F.max("hash")).first()[0]
    sample = positives.filter(text_hash <= cutoff).withColumn("doc_id", lit(None))
    return materialize(texts_by_key(sample).distinct())


def _document_frequencies(
    texts: DataFrame, candidate_slots: np.ndarray | None = None
) -> DataFrame:
    """Return the document frequency ``n`` per ``slot``, optionally only for ``candidate_slots``."""
    slot_mask = np.full(1 << _SLOT_BITS, candidate_slots is None)
    slot_mask[[] if candidate_slots is None else candidate_slots] = True
    slot_mask = np.packbits(slot_mask, bitorder="little")

    def count_documents(batch: pa.RecordBatch) -> dict:
        words = split_alphanumeric_words(batch["text"].to_pylist())
        slot = _slots(words.hashes)
        is_selected = (
            slot_mask.take(slot >> 3) >> (slot.astype(np.uint8) & 7) & 1
        ).view(bool)
        pairs, _ = value_counts(
            (slot << 32 | offsets_to_row_indices(words.bounds))[is_selected]
        )
        return dict(zip(("slot", "n"), value_counts(pairs >> 32)))

    partial_counts = map_slices(
        texts.select("text"), count_documents, "slot long, n long", 4 << 20
    )
    return partial_counts.groupBy("slot").agg(F.sum("n").alias("n"))


def _select_toxic_features(
    sample: Materialized,
    texts: DataFrame,
    n_texts: int,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Select the slots that predict toxicity, estimating precision from the Wilson lower bound."""
    positive_counts = materialize(
        _document_frequencies(sample.frame).filter("n > 1").toDF("slot", "hits")
    )
    candidates = positive_counts.frame.select("slot").toArrow()["slot"].to_numpy()
    counts = positive_counts.frame.join(
        _document_frequencies(texts, candidates), "slot", "left"
    )
    hits = col("hits")
    n = greatest("n", "hits")
    z = _WILSON_Z
    lower_bound = (hits + z**2 / 2 - z * sqrt(hits * (1 - hits / n) + z**2 / 4)) / (
        n + z**2
    )
    label_frequency = min(sample.n_rows / (prior * n_texts), 1.0)
    precision = least(lower_bound / label_frequency, lit(1.0))
    informative = counts.filter(precision >= settings.min_precision)
    top_features = informative.orderBy(desc(precision * hits), "slot").limit(
        settings.max_words
    )
    return top_features.select("slot").toArrow()["slot"].to_numpy()


def _extract_features(texts: DataFrame, slots: np.ndarray) -> DataFrame:
    featurize = _Featurizer(slots)

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        matrix = featurize(batch["text"].to_pylist())
        offsets = sizes_to_offsets(np.bincount(matrix.row, minlength=matrix.n_rows))
        columns = to_list_array(matrix.column, offsets)
        values = to_list_array(matrix.value, offsets)
        return {"row_key": batch["row_key"], "columns": columns, "values": values}

    return map_slices(
        texts, featurize_batch, f"{ROW_KEY}, columns array<long>, values array<double>"
    )


def _to_sparse_matrix(features: pa.Table) -> SparseRows:
    """Build a sparse matrix with rows sorted by text hash, so task retries give identical sums."""
    features = features.flatten().sort_by("row_key.text_hash")
    (columns, offsets), (values, _) = from_list_array(
        features["columns"]
    ), from_list_array(features["values"])
    return SparseRows(offsets_to_row_indices(offsets), columns, values, len(features))
