"""Hashed 64-bit features for every segment of up to ``MAX_SEGMENT_TOKENS`` tokens in a batch of texts.

There are four feature groups: start (``opening``), end (``closing``), shape (``form``) and context (``setting``).
The first three are shared by many segments.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.llm.arrays import sizes_to_offsets, flatten_binary
from lotline.llm.texts import hash_strings, hash_words

MAX_SEGMENT_TOKENS = 8

# Words in a class share one CRF feature, because they signal the same kind of PII or hard negative.
_WORD_CLASSES = {
    "<title>": "mr mrs ms dr prof herr frau mme sra dear signed name",
    "<street>": "street avenue road lane drive boulevard terrace",
    "<street_first>": "calle rue",
    "<street_last>": "straße weg",
    "<call>": "tel telephone telefon teléfono phone fax mobile cell call dial",
    "<person>": "me us him her them",
    "<product>": "isbn issn ean upc sku order invoice ticket receipt ref item serial batch tracking time timestamp",
    "<section>": "chapter episode page section volume figure table part step level season track",
    "<anybody>": """valued customer customers sir sirs madam team all reader readers colleague colleagues friend friends
        user users member members guest guests hiring manager editor parents students""",
    "<article>": "the a an",
}
# German addresses join the street name and street type into one compound word.
_COMPOUND_STREET_PATTERN = "..(straße|strasse|gasse|allee|weg|platz)$"
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def _token_shape(token: str) -> str:
    """Return the shape of a numeric or alphanumeric token: a type character followed by a length bucket."""
    if not token:
        return "$"
    if token.lstrip("+(").isdigit():
        return f"{'9' if token.isdigit() else token[0]}{min(len(token), 20)}"
    return f"{'X' if token[:4].isalpha() and token.isupper() else 'x'}{min(len(token), 32).bit_length()}"


def _hash_tokens(words: str | pa.Array) -> np.ndarray:
    return hash_words(pa.array([words]) if isinstance(words, str) else words)[0]


def _combine_feature_hashes(*features: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, feature: (acc ^ acc >> 32) * _HASH_MULTIPLIER + feature, features
    )


@cache
def _build_alphanumeric_table() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _find_token_ranges(
    code_points: np.ndarray, is_digit: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each text's alphanumeric runs. A + or ( before a digit also starts a run."""
    in_token = _build_alphanumeric_table().take(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    prefix_positions = np.flatnonzero(
        ((code_points == ord("+")) | (code_points == ord("(")))[:-1]
        & is_digit[1:]
        & ~is_boundary[1:-1]
    )
    in_token[prefix_positions] = is_boundary[prefix_positions] = True
    prev_in_token = np.append(False, in_token)
    next_in_token = np.append(in_token, False)
    return np.flatnonzero(
        next_in_token & (is_boundary | ~prev_in_token)
    ), np.flatnonzero(prev_in_token & (is_boundary | ~next_in_token))


def _dictionary_encode_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode sorted byte ranges. Return the distinct strings and each range's index into them."""
    offsets = np.column_stack([starts, ends]).ravel()
    substrings = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    encoded = substrings.take(np.arange(0, len(substrings), 2)).dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy().astype(
        np.intp
    )


class Segments:
    """A batch of texts as one flat token sequence, with two empty padding tokens before, between and after the texts.

    ``starts``, ``ends`` and ``text_bounds`` are code point offsets into the concatenated texts. The tokens of text
    ``i`` are in ``token_bounds[i]:token_bounds[i + 1]``, where the last two are padding.
    """

    def __init__(self, texts: pa.Array):
        data, byte_offsets = flatten_binary(texts)
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
        self.text_bounds = byte_offsets - np.searchsorted(
            continuation_positions, byte_offsets
        )
        starts, ends = _find_token_ranges(code_points, is_digit, self.text_bounds)
        first_tokens = np.searchsorted(starts, self.text_bounds)
        self.token_bounds = first_tokens + 2 * np.arange(1, len(first_tokens) + 1)
        self.starts, self.ends = (
            np.insert(offsets, first_tokens.repeat(2), self.text_bounds.repeat(2))
            for offsets in (starts, ends)
        )

        # Convert code point offsets to byte offsets: each UTF-8 continuation byte shifts all later offsets by one.
        shift_positions = continuation_positions - np.arange(
            len(continuation_positions)
        )
        byte_starts, byte_ends = (
            offsets + np.searchsorted(shift_positions, offsets, "right")
            for offsets in (self.starts, self.ends)
        )
        tokens, self._token = _dictionary_encode_ranges(data, byte_starts, byte_ends)
        gaps, self._gap = _dictionary_encode_ranges(
            data, byte_ends[:-1], byte_starts[1:]
        )
        self._describe(tokens, pc.utf8_slice_codeunits(gaps, 0, 4))

        # Luhn prefix sums: one doubles the digits at even positions, the other those at odd positions.
        digits = code_points[is_digit] - ord("0")
        doubled = 2 * digits - 9 * (digits > 4)
        parities = np.arange(len(digits)) % 2
        self._luhn = np.stack(
            [
                sizes_to_offsets(np.where(parities == parity, doubled, digits))
                for parity in (0, 1)
            ]
        )
        self._digits_before = np.searchsorted(np.flatnonzero(is_digit), self.starts)

    def _describe(self, tokens: pa.Array, gaps: pa.Array) -> None:
        """Precompute the feature inputs for each distinct token and each distinct gap between tokens."""
        is_non_alpha = pc.invert(pc.utf8_is_alpha(tokens))
        non_alpha_tokens = tokens.filter(is_non_alpha).to_pylist()
        case_shapes = pc.if_else(
            pc.utf8_is_lower(tokens),
            "a",
            pc.if_else(pc.utf8_is_upper(tokens), "U", "C"),
        )
        shapes = pc.replace_with_mask(
            case_shapes,
            is_non_alpha,
            pa.array(map(_token_shape, non_alpha_tokens), pa.string()),
        )
        use_shape = pc.or_(is_non_alpha, pc.greater_equal(pc.utf8_length(tokens), 20))
        words = pc.if_else(use_shape, shapes, pc.utf8_lower(tokens))
        units = pc.if_else(pc.is_in(words, pa.array(["at", "dot"])), words, shapes)
        self._words, self._units = _hash_tokens(words), _hash_tokens(units)
        for class_name, class_words in _WORD_CLASSES.items():
            self._words[np.isin(self._words, _hash_tokens(class_words))] = _hash_tokens(
                class_name
            )
        self._words[
            np.asarray(pc.match_substring_regex(words, _COMPOUND_STREET_PATTERN))
        ] = _hash_tokens("<compound_street>")
        self._sorts, self._unit_sorts = (
            _hash_tokens(pc.utf8_slice_codeunits(values, 0, 1))
            for values in (shapes, units)
        )
        self._loose_units = np.where(
            np.isin(self._units, _hash_tokens("at dot")), self._units, _hash_tokens("w")
        )
        self._is_at, self._is_byte = self._words == _hash_tokens("at"), np.zeros(
            len(tokens), bool
        )
        self._is_byte[np.asarray(is_non_alpha)] = [
            token.isdigit() and token.zfill(4) <= "0255" for token in non_alpha_tokens
        ]
        self._gaps, self._is_space = hash_strings(gaps), np.asarray(
            pc.utf8_is_space(gaps)
        )
        self._has_at = np.asarray(pc.match_substring(gaps, "@"))

    def opening(self, first_tokens: np.ndarray) -> list[np.ndarray]:
        """Return the features shared by all segments that start at the given tokens."""
        token_ids = self._token[first_tokens]
        prev_ids = self._token[first_tokens - 1]
        gap_hashes = self._gaps[self._gap[first_tokens - 1]]
        return [
            self._words[token_ids],
            _combine_feature_hashes(self._words[prev_ids], gap_hashes),
            _combine_feature_hashes(
                self._sorts[prev_ids], gap_hashes, self._sorts[token_ids]
            ),
            _combine_feature_hashes(
                self._words[self._token[first_tokens - 2]], self._words[prev_ids]
            ),
            np.zeros(len(first_tokens), np.uint64),
        ]

    def closing(self, last_tokens: np.ndarray) -> list[np.ndarray]:
        """Return the features shared by all segments that end at the given tokens."""
        token_ids = self._token[last_tokens]
        next_ids = self._token[last_tokens + 1]
        gap_hashes = self._gaps[self._gap[last_tokens]]
        return [
            self._words[token_ids],
            _combine_feature_hashes(
                self._sorts[token_ids], gap_hashes, self._unit_sorts[next_ids]
            ),
        ]

    def _digit_feature(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode the length of each digit range and whether it is a valid card number."""
        counts = np.minimum(ends - starts, 23)
        feature = 2 * counts
        rows = np.flatnonzero((counts >= 13) & (counts <= 19))
        starts, ends = starts[rows], ends[rows]
        feature[rows] += (
            self._luhn[ends % 2, ends] - self._luhn[ends % 2, starts]
        ) % 10 == 0
        return feature.view(np.uint64)

    def form(self, first_tokens: np.ndarray, length: int) -> list[np.ndarray]:
        """Return the features derived from the token shapes, gaps and digits within each segment."""
        positions = first_tokens + np.arange(length)[:, None]
        token_ids = self._token[positions]
        gap_ids = self._gap[positions[:-1]]
        unit_hashes = self._units[token_ids]
        gap_hashes = self._gaps[gap_ids]
        return [
            _combine_feature_hashes(
                *_combine_feature_hashes(unit_hashes[:-1], gap_hashes), unit_hashes[-1]
            ),
            (2 * length + self._is_byte[token_ids].all(axis=0)).view(np.uint64),
            _combine_feature_hashes(
                np.zeros(len(first_tokens), np.uint64),
                *_combine_feature_hashes(self._loose_units[token_ids[:-1]], gap_hashes),
            ),
            (MAX_SEGMENT_TOKENS * length + self._is_space[gap_ids].sum(axis=0)).view(
                np.uint64
            ),
            self._digit_feature(
                self._digits_before[first_tokens],
                self._digits_before[first_tokens + length],
            ),
            (
                self._has_at[gap_ids].sum(axis=0)
                + self._is_at[token_ids[1:-1]].sum(axis=0)
            ).view(np.uint64),
        ]

    def setting(self, first_tokens: np.ndarray, length: int) -> list[np.ndarray]:
        """Return the context feature, which crosses the preceding word with each segment's first and last token types."""
        prev_words = self._words[self._token[first_tokens - 1]]
        boundary_types = self._sorts[
            self._token[[first_tokens, first_tokens + length - 1]]
        ]
        return [_combine_feature_hashes(prev_words, *boundary_types, min(length, 4))]

    def tokens(self) -> np.ndarray:
        """Return all token indices, excluding the leading and trailing padding."""
        return np.arange(2, len(self.starts) - 2)

    def by_length(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, which windows over consecutive ``tokens`` lie within one text, and their shape keys."""
        token_ids = self._token[tokens]
        gap_hashes = self._gaps[self._gap[tokens]]
        digit_starts = self._digits_before[tokens]
        digit_ends = self._digits_before[tokens + 1]
        keys = unit_hashes = self._units[token_ids] + self._is_byte[token_ids]
        is_valid = is_non_padding = self.ends[tokens] > self.starts[tokens]
        transition_hashes = _combine_feature_hashes(gap_hashes[:-1], unit_hashes[1:])
        for length in range(1, min(MAX_SEGMENT_TOKENS, len(tokens)) + 1):
            if length > 1:
                keys = _combine_feature_hashes(
                    keys[:-1], transition_hashes[length - 2 :]
                )
                is_valid = is_valid[:-1] & is_non_padding[length - 1 :]
            digit_feature = self._digit_feature(
                digit_starts[: len(keys)], digit_ends[length - 1 :]
            )
            yield length, is_valid, _combine_feature_hashes(keys, digit_feature)
