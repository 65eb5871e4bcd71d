"""SentencePiece BPE encoding and decoding, vectorized as merge rounds over flat arrays.

The distinct words in a batch of texts are stored in one symbol array. Each round finds the best-ranked pair in every
word with a segmented minimum, merges the leftmost such pair in all words at once, and compacts the array.
The ``sentencepiece`` library is only used to load the model and normalize text. No shuffle is required.

Null text is treated as empty and yields no ids, and null ids decode to an empty string. Texts are never truncated.
Rows are processed independently, and the functions return Column expressions, so column names cannot collide.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from lotline.llm.texts import map_text, struct_array

SPACE_MARKER = "▁"
# Each round merges one pair per word, so very long words could take thousands of rounds. They fall back to a heap.
MAX_MERGE_ROUNDS = 100

_NO_RANK = np.iinfo(np.int32).max
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_SELF_TEST_TEXT = "  The tokenizer's self-test:\tnaïve 12345 words\nand \U0010fffd, unbelievably uncharacteristic. "


@dataclass(frozen=True)
class _MergeTable:
    """Lookup table of mergeable piece pairs. ``ranks`` and ``merged`` end with a sentinel for all other pairs."""

    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int], scores: np.ndarray) -> _MergeTable:
        splits = [
            (piece[:i], piece[i:], piece)
            for piece in vocab
            for i in range(1, len(piece))
        ]
        left, right, merged = np.array(
            [
                [vocab[part] for part in parts]
                for parts in splits
                if vocab.keys() >= {*parts}
            ]
        ).T
        ranks = np.unique(-scores, return_inverse=True)[1][merged]
        return cls(
            pd.Index((left << 32) + right),
            np.append(ranks, _NO_RANK).astype(np.int32),
            np.append(merged, 0),
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer((left << 32) + right)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until none remain. Return the merged symbols and the word offsets."""
        result = symbols.copy()
        is_retained = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        word_ids = offsets_to_row_indices(offsets)
        pair_ids = self.find(symbols, np.roll(symbols, -1))
        pair_ids[offsets[1:] - 1] = -1
        for _ in range(MAX_MERGE_ROUNDS):
            if not len(positions):
                break
            ranks = self.ranks[pair_ids]
            word_offsets = find_run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            keep = min_ranks != _NO_RANK
            left = np.flatnonzero((ranks == min_ranks) & keep)
            left = left[find_run_offsets(word_ids[left])[:-1]]
            result[positions[left]] = self.merged[pair_ids[left]]
            is_retained[positions[left + 1]] = keep[left + 1] = False

            stale = np.zeros(len(positions), bool)
            stale[left] = stale[left - 1] = True
            positions = positions[keep]
            word_ids = word_ids[keep]
            pair_ids = pair_ids[keep]
            stale = np.flatnonzero(stale[keep])
            pair_ids[stale] = -1
            stale = stale[stale + 1 < len(positions)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            pair_ids[stale] = self.find(
                result[positions[stale]], result[positions[stale + 1]]
            )

        for start, end in pairwise(find_run_offsets(word_ids)):
            result[positions[start:end]], is_retained[positions[start:end]] = (
                self._finish(result[positions[start:end]].tolist())
            )
        return result[is_retained], sizes_to_offsets(is_retained)[offsets]

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )

    def _finish(self, symbols: list[int]) -> tuple[list[int], list[bool]]:
        """Apply the remaining merges to one long word in place. Return its symbols and a mask of those retained."""
        size = len(symbols)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        is_retained = [True] * size

        def get_merge_candidate(left: int) -> tuple[int, int, int] | None:
            if left >= 0 and is_retained[left] and next_index[left] < size:
                if merge := self._by_pair.get(
                    (symbols[left] << 32) + symbols[next_index[left]]
                ):
                    return merge[0], left, merge[1]
            return None

        heap = sorted(filter(None, map(get_merge_candidate, range(size))))
        while heap:
            _, left, merged = entry = heapq.heappop(heap)
            if entry == get_merge_candidate(left):
                right = next_index[left]
                symbols[left], is_retained[right] = merged, False
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for candidate in filter(
                    None,
                    (get_merge_candidate(prev_index[left]), get_merge_candidate(left)),
                ):
                    heapq.heappush(heap, candidate)
        return symbols, is_retained


class SentencePieceModel:
    """A SentencePiece BPE model with byte fallback and no pieces that span words. Other models raise ``ValueError``."""

    def __init__(self, path: str):
        self._library = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        all_ids = list(range(len(processor)))
        pieces = processor.id_to_piece(all_ids)
        is_byte = np.array(processor.is_byte(all_ids))
        is_special = np.array(processor.is_control(all_ids)) | np.array(
            processor.is_unknown(all_ids)
        )
        vocab = {
            pieces[index]: index
            for index in np.flatnonzero(~is_byte & ~is_special).tolist()
        }
        if is_byte.sum() != 256 or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocab
        ):
            raise ValueError(
                f"{path} has no byte fallback, or has pieces that cross words."
            )

        self._merges = _MergeTable.of(vocab, np.array(processor.get_score(all_ids)))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        char_to_id = {
            ord(piece): index for piece, index in vocab.items() if len(piece) == 1
        }
        self._letters = pd.Index(list(char_to_id))
        self._letter_ids = np.array(list(char_to_id.values()))

        surface_forms = [piece.replace(SPACE_MARKER, " ").encode() for piece in pieces]
        for index in np.flatnonzero(is_special).tolist():
            surface_forms[index] = processor.decode([index]).encode()
        for byte, index in enumerate(self._byte_ids):
            surface_forms[index] = bytes([byte])
        self._surfaces = pa.array(surface_forms, pa.binary())
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        self._opens_with_prefix = np.array(
            [adds_dummy_prefix and piece.startswith(SPACE_MARKER) for piece in pieces]
        )

        test_texts = pa.array([_SELF_TEST_TEXT, "".join(list(vocab)[::50])])
        if self.encode(test_texts).to_pylist() != processor.encode(
            test_texts.to_pylist(), num_threads=1
        ):
            raise ValueError(f"{path} is not a plain BPE model.")

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize and split texts. Return the UTF-32 words, with leading space markers, and per-text offsets."""
        normalized = [self._library.normalize(text) for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        is_marker = code_points == ord(SPACE_MARKER)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(
            code_points, word_offsets
        ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    def _spell_out(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: expand unknown characters, stored as bit-inverted code points, to UTF-8 byte ids."""
        code_points = ~symbols[symbols < 0]
        sizes = np.ones(len(symbols), np.int64)
        sizes[symbols < 0] = np.digitize(code_points, [0, 0x80, 0x800, 0x10000])
        ids = np.repeat(symbols, sizes)
        ids[ids < 0] = self._byte_ids[
            np.frombuffer(
                code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), "u1"
            )
        ]
        return ids.astype(np.int32), sizes_to_offsets(sizes)[offsets]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS ids."""
        words, text_offsets = self._words(texts)
        code_points, offsets = flatten_binary(words.dictionary, "<u4")
        code_points = code_points.astype(np.int64)
        char_indices = self._letters.get_indexer(code_points)
        symbols = np.where(
            char_indices < 0, ~code_points, self._letter_ids[char_indices]
        )
        ids, offsets = self._spell_out(*self._merges.apply(symbols, offsets))
        word_indices = words.indices.to_numpy()
        sizes = np.diff(offsets)[word_indices]
        return to_list_array(
            ids[concat_ranges(offsets[word_indices], sizes)],
            sizes_to_offsets(sizes)[text_offsets],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Control ids are skipped, and invalid UTF-8 bytes become U+FFFD."""
        ids = pc.list_flatten(id_lists)
        if ids.null_count:
            raise ValueError("A list of ids holds a null.")
        data, piece_offsets = flatten_binary(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        # Strip the dummy prefix space added during encoding; it is in the first piece that decodes to non-empty text.
        starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        prefix_positions = starts[
            self._opens_with_prefix[
                ids.to_numpy()[np.searchsorted(piece_offsets, starts, "right") - 1]
            ]
        ]
        texts = to_binary_array(
            np.delete(data, prefix_positions),
            text_offsets - np.searchsorted(prefix_positions, text_offsets),
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_INVALID_BYTE_PATTERN.sub("�", text) for text in escaped], pa.string()
            )


def encode_text(model: SentencePieceModel) -> Column:
    """Encode the ``text`` column as token ids."""
    return map_text(model.encode, "array<int>")


def decoded(model: SentencePieceModel, ids: Column | str) -> Column:
    """Decode a column of token ids to text. An out-of-vocabulary id raises an error."""
    return F.arrow_udf(lambda id_lists: model.decode(id_lists), "string")(ids)


def round_trip_text(model: SentencePieceModel) -> Column:
    """Encode and decode the ``text`` column in a single UDF, returning a struct of ``ids`` and ``decoded``."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return struct_array(ids=ids, decoded=model.decode(ids))

    return map_text(encode_and_decode, "ids array<int>, decoded string")
