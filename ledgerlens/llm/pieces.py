"""Shuffle-free SentencePiece encoding and decoding of DataFrames.

Requires a BPE model with byte fallback and no text normalization. Every Arrow batch is spot-checked
against the ``sentencepiece`` library, so an unsupported model fails the job instead of producing
incorrect token ids.
"""

import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerlens.errors import AnalysisError, MissingInputError
from ledgerlens.llm.documents import map_slices, texts_by_id
from ledgerlens.llm.piece_vocabulary import PieceVocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is encoded once per slice, so larger slices benefit more from deduplication.
_SLICE_BYTES = 2 << 20
_NORMALIZATION_PROBE = "  Two  spaces,\ta ﬁne café Ａ\n"


@dataclass(repr=False)
class PieceModel:
    """A loaded model. Validates one in ``check_every`` texts per batch; use 1 to validate all."""

    content: bytes
    vocabulary: PieceVocabulary
    check_every: int = 64
    _library: SentencePieceProcessor | None = None

    @classmethod
    def load(
        cls, path: str | Path | None = None, check_every: int = 64
    ) -> "PieceModel":
        """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        model_path = Path(
            path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_MODEL)
        )
        if not model_path.is_file():
            raise MissingInputError(
                f"No SentencePiece model at {model_path}; is TOKENIZER_DIR set?"
            )
        content = model_path.read_bytes()
        vocabulary = PieceVocabulary.of(SentencePieceProcessor(model_proto=content))
        cls(content, vocabulary).encode([_NORMALIZATION_PROBE.encode()])
        return cls(content, vocabulary, check_every)

    def library(self) -> SentencePieceProcessor:
        if self._library is None:
            self._library = SentencePieceProcessor(
                model_proto=self.content, num_threads=1
            )
        return self._library

    def encode(self, raw_texts: list[bytes]) -> pa.ListArray:
        texts = [text.decode(errors="replace") for text in raw_texts]
        ids = self.vocabulary.encode(texts)
        sample = slice(None, None, self.check_every)
        if ids[sample].to_pylist() != self.library().encode(texts[sample]):
            raise AnalysisError(
                "The sentencepiece library encodes differently with this model"
            )
        return ids

    def decode(self, ids: pa.ListArray) -> list[str]:
        texts = self.vocabulary.decode(ids)
        sample = slice(None, None, self.check_every)
        if texts[sample] != [
            self.library().decode(row or []) for row in ids[sample].to_pylist()
        ]:
            raise AnalysisError(
                "The sentencepiece library decodes differently with this model"
            )
        return texts


def encode_pieces(
    docs: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids`` without BOS or EOS tokens.

    ``with_decoded`` decodes the ids into a ``decoded`` column in the same pass. Null and empty
    texts have no tokens. Invalid UTF-8 bytes are replaced with U+FFFD.

    Ties between merge scores go to the leftmost pair. Long texts are not truncated. Duplicate rows
    and null document ids are preserved, extra columns are ignored, and empty input produces no
    rows.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = model.encode(batch["text"].to_pylist())
        decoded = {"decoded": model.decode(ids)} if with_decoded else {}
        return {"doc_id": batch["doc_id"], "ids": ids} | decoded

    schema = "doc_id long, ids array<int>" + ", decoded string" * with_decoded
    return map_slices(texts_by_id(docs), encode_batch, schema, _SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of ``doc_id`` and token ``ids`` into ``doc_id`` and ``text``.

    Null lists and control ids decode to the empty string. A null or out-of-vocabulary token id
    raises an error, as it does in the ``sentencepiece`` library.
    """

    def decode_batches(batches):
        for batch in batches:
            texts = pa.array(model.decode(batch["ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    typed_df = encoded.select(
        encoded["doc_id"].cast("long"), encoded["ids"].cast("array<int>")
    )
    return typed_df.mapInArrow(decode_batches, "doc_id long, text string")
