"""Detect and collapse repetition loops in degenerate text, where a word sequence repeats consecutively.

A run is a maximal periodic span of words, reported with its smallest period. Runs of any period are found from their
Lyndon roots. Every word in a run belongs to a long phrase that occurs at least twice in its text, so all other words
can safely be filtered out before grouping. Each text is processed within its input partition, with no shuffle.

Words are split on ASCII whitespace and compared exactly. Null text is treated as empty, text is never truncated, and
rows are processed independently. ``find_periodic_runs`` returns a column expression, so it cannot conflict with
existing columns, and empty input gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix_hashes,
    offsets_to_row_indices,
)
from lotline.llm.lyndon import find_runs
from lotline.llm.texts import Words, map_text, split_words, struct_array

MIN_WORDS = 24
MIN_EXPONENT = 3

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any of the given ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _repeated_phrase_mask(
    words: Words, text_indices: np.ndarray, length: int
) -> np.ndarray:
    """Flag words that may be in a phrase of ``length`` words repeated within their text, with no false negatives."""
    hashes = mix_hashes((text_indices << 32 | words.codes).view(np.uint64))
    hashed_length = 1
    while hashed_length < length:
        shift = min(hashed_length, length - hashed_length)
        hashes = mix_hashes(3 * hashes[:-shift] + hashes[shift:])
        hashed_length = hashed_length + shift
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = np.flatnonzero(is_repeated.to_numpy(zero_copy_only=False))
    return _coverage_mask(starts, starts + length, len(text_indices))


def collapse_runs(
    texts: pa.Array, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT
) -> pa.StructArray:
    """Return the ``runs`` and the ``collapsed`` form of each text."""
    words = split_words(texts, keep_case=True)
    text_indices = offsets_to_row_indices(words.bounds)
    # A run shifted by its period matches itself over at least this many words.
    candidates = np.flatnonzero(
        _repeated_phrase_mask(
            words, text_indices, min_words - min_words // min_exponent
        )
    )
    gaps = np.flatnonzero(np.diff(candidates + text_indices[candidates]) > 1) + 1
    # Insert a unique sentinel at each gap so that no run can span it.
    symbols = np.insert(words.codes[candidates], gaps, -1 - np.arange(len(gaps)))
    starts, periods, lengths = find_runs(symbols, min_words, min_exponent).T
    starts = np.insert(candidates, gaps, 0)[starts]

    runs = struct_array(
        start=starts - words.bounds[text_indices[starts]],
        length=lengths,
        period=periods,
    )
    keep_mask = ~_coverage_mask(starts + periods, starts + lengths, len(text_indices))
    retained_words = to_list_array(
        words.vocabulary.cast(pa.string()).take(words.codes[keep_mask]),
        sizes_to_offsets(keep_mask)[words.bounds],
    )
    runs_by_text = to_list_array(runs, np.searchsorted(starts, words.bounds))
    return struct_array(
        runs=runs_by_text, collapsed=pc.binary_join(retained_words, " ")
    )


def find_periodic_runs(
    min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT
) -> Column:
    """Return a struct column with the ``runs`` and the ``collapsed`` form of the ``text`` column.

    A run has at least ``min_words`` words and ``min_exponent`` periods. Runs are ordered by ``start`` (a zero-based
    word index), then by ``period``. The collapsed text drops every word after the first period of each run and joins
    the remaining words with single spaces.
    """
    if min_words < 1 or min_exponent < 2:
        raise ValueError("A run has at least one word and two periods.")
    return map_text(
        lambda texts: collapse_runs(texts, min_words, min_exponent), _RESULT_SCHEMA
    )


def max_exponent_run(runs: Column) -> Column:
    """Return the first run with the highest exponent (length / period, compared exactly), or null if there is none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)
