"""An array-backed SentencePiece BPE vocabulary with priority-queue encoding.

Encoding starts from single characters. The queue holds every adjacent symbol pair that forms a
piece. The highest-scoring pair is merged (leftmost on ties) and the new adjacent pairs are queued,
until the queue is empty. A merge cannot span two characters that are never adjacent in any piece,
so texts are split into short segments that are deduplicated per batch and encoded independently.
"""

import heapq
import re
import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ledgerlens.errors import AnalysisError
from ledgerlens.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    find_sorted_indices,
    concat_ranges,
    to_list_array,
)

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
_TOMBSTONE = -1
_MAX_VECTORIZED_SYMBOLS = 48
_UNDECODABLE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True, repr=False)
class PieceVocabulary:
    """Lookup tables for a model. The id ``len(surfaces)`` marks an out-of-vocabulary character."""

    surfaces: pa.BinaryArray
    opens_word: np.ndarray
    byte_ids: np.ndarray
    characters: np.ndarray
    character_ids: np.ndarray
    joinable_bytes: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    prefix: str

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "PieceVocabulary":
        vocab_size = model.get_piece_size()
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise AnalysisError("The SentencePiece model must have byte fallback")
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in special_checks)
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        is_word_start = np.array(
            [
                surfaces.get(piece_id, b"").startswith(b" ")
                for piece_id in range(vocab_size)
            ]
        )
        joinable_bytes = np.zeros((256, 256), bool)
        joinable_bytes[:, 0x80:0xC0] = True
        for surface in surfaces.values():
            joinable_bytes[list(surface[:-1]), list(surface[1:])] = True
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
        }
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()

        characters = sorted(
            (ord(piece), piece_id) for piece, piece_id in ids.items() if len(piece) == 1
        )
        merges = sorted(
            (ids[piece[:split]] * (vocab_size + 1) + ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        pairs, pair_ids = np.array(merges).T
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(vocab_size)],
            return_inverse=True,
        )[1]
        return cls(
            pa.array([surfaces.get(piece_id, b"") for piece_id in range(vocab_size)]),
            is_word_start,
            byte_ids,
            *np.array(characters, np.int32).T,
            joinable_bytes.ravel(),
            np.ascontiguousarray(pairs),
            np.append(ranks[pair_ids], _NO_MERGE).astype(np.int32),
            np.append(pair_ids, _TOMBSTONE).astype(np.int32),
            " " * model.normalize("a").startswith(_SPACE_MARK),
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed_texts = [
            (text and self.prefix + text).replace(_SPACE_MARK, " ").encode()
            for text in texts
        ]
        text_bounds = sizes_to_offsets([len(text) for text in prefixed_texts])
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable_bytes[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(segment_bounds), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(segment_bounds) - 1, buffers
        )
        distinct = segments.dictionary_encode()
        ids, bounds = from_list_array(
            self._encode_segments(distinct.dictionary).take(distinct.indices)
        )
        return to_list_array(ids, bounds[np.searchsorted(segment_bounds, text_bounds)])

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, bounds = from_list_array(id_lists)
        surfaces = self.surfaces.take(ids)
        is_nonempty = pc.binary_length(surfaces).to_numpy() > 0
        # Control ids decode to nothing, but bytes on either side must not combine into a character.
        part_bounds = np.union1d(bounds, np.flatnonzero(~is_nonempty))
        parts = list(
            map(
                _decode_utf8,
                pc.binary_join(to_list_array(surfaces, part_bounds), b"").to_pylist(),
            )
        )
        nonempty_indices = np.append(np.flatnonzero(is_nonempty), len(ids))
        has_prefix = np.append(self.opens_word[ids], False)[
            nonempty_indices[nonempty_indices.searchsorted(bounds)]
        ]
        return [
            "".join(parts[start:end])[len(self.prefix) * bool(strip_prefix) :]
            for (start, end), strip_prefix in zip(
                pairwise(part_bounds.searchsorted(bounds)), has_prefix
            )
        ]

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        sizes = pc.utf8_length(segments).to_numpy()
        bounds = sizes_to_offsets(sizes)
        text = "".join(segments.to_numpy(zero_copy_only=False))
        oov_id = len(self.surfaces)
        char_to_id = np.full(sys.maxunicode + 1, oov_id, np.int32)
        char_to_id[self.characters] = self.character_ids
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = char_to_id[code_points]

        for size in np.unique(sizes[(sizes > 1) & (sizes <= _MAX_VECTORIZED_SYMBOLS)]):
            positions = bounds[:-1][sizes == size, None] + np.arange(size)
            symbols[positions] = self._merge_in_lockstep(symbols[positions])
        for segment_idx in np.flatnonzero(sizes > _MAX_VECTORIZED_SYMBOLS):
            span = slice(bounds[segment_idx], bounds[segment_idx + 1])
            symbols[span] = self._merge_by_heap(symbols[span].tolist())

        n_ids = (symbols != _TOMBSTONE).astype(np.int8)
        oov_positions = np.flatnonzero(symbols == oov_id)
        n_ids[oov_positions] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[oov_positions], side="right"
        )
        id_bounds = sizes_to_offsets(n_ids)
        ids = symbols.repeat(n_ids)
        utf8 = np.frombuffer(
            code_points[oov_positions].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(id_bounds[oov_positions], n_ids[oov_positions])] = (
            self.byte_ids[utf8]
        )
        return to_list_array(ids, id_bounds[bounds])

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the pair tables, or -1 (the sentinel) if it cannot merge."""
        return find_sorted_indices(
            self.pairs, left.astype(np.int64) * (len(self.surfaces) + 1) + right
        )

    def _merge_in_lockstep(self, segments: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE merges to equal-length segments, one merge per segment per step.

        ``ranks`` holds the rank of the pair starting at each active symbol. Rows are padded with
        sentinels that never merge, and active symbols form a doubly linked list.
        """
        padded = np.pad(segments, ((0, 0), (1, 1)), constant_values=len(self.surfaces))
        symbols, width = padded.ravel(), padded.shape[1]
        prev_idx = np.arange(len(symbols)) - 1
        next_idx = np.arange(len(symbols)) + 1
        merges = self._merges(segments[:, :-1], segments[:, 1:])
        merges = np.pad(merges, ((0, 0), (1, 2)), constant_values=-1).ravel()
        ranks = self.pair_ranks[merges]
        rows = np.arange(len(segments))
        while len(rows):
            best = rows * width + ranks.reshape(-1, width)[rows].argmin(axis=1)
            can_merge = ranks[best] != _NO_MERGE
            rows, left = rows[can_merge], best[can_merge]
            right = next_idx[left]
            symbols[left], symbols[right] = self.pair_ids[merges[left]], _TOMBSTONE
            next_idx[left], prev_idx[next_idx[right]], ranks[right] = (
                next_idx[right],
                left,
                _NO_MERGE,
            )
            changed = np.concatenate([prev_idx[left], left])
            merges[changed] = self._merges(symbols[changed], symbols[next_idx[changed]])
            ranks[changed] = self.pair_ranks[merges[changed]]
        return padded[:, 1:-1]

    def _merge_by_heap(self, segment: list[int]) -> list[int]:
        """Apply BPE merges to one long segment in ``O(n log n)`` time using a heap."""
        sentinel = len(self.surfaces)
        symbols = [sentinel, *segment, sentinel]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, ...]] = []

        def push_candidate(left: int) -> None:
            left_id = symbols[left]
            right_id = symbols[next_idx[left]]
            pair_key = left_id * (sentinel + 1) + right_id
            merge_idx = self.pairs.searchsorted(pair_key) % len(self.pairs)
            if self.pairs.item(merge_idx) == pair_key:
                rank = self.pair_ranks.item(merge_idx)
                piece_id = self.pair_ids.item(merge_idx)
                heapq.heappush(heap, (rank, left, left_id, right_id, piece_id))

        for left in range(1, len(segment)):
            push_candidate(left)
        while heap:
            _, left, left_id, right_id, piece_id = heapq.heappop(heap)
            right = next_idx[left]
            if (symbols[left], symbols[right]) == (left_id, right_id):
                symbols[left], symbols[right] = piece_id, _TOMBSTONE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[1:-1]


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE.sub("�", raw.decode(errors="surrogateescape"))
