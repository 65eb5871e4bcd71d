"""Track CSV quote state across the lines of a file split, which may start inside or outside a quoted field.

Each line applies one of four state transitions: preserve, toggle, reset to inside quotes, or reset to outside quotes.
The state after a line is therefore the state set by the last reset, XORed with the parity of the toggles since then.
Spark cannot access the previous row without a shuffle, so this step runs on Arrow batches.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

START_STATES = ("if_outside", "if_inside")
_STATE_TYPE = "struct<records: bigint, is_open: boolean, is_piece: boolean>"
SCAN_RESULT_SCHEMA = ", ".join(
    [
        "line_no bigint",
        "strict_fields bigint",
        *(f"{start} {_STATE_TYPE}" for start in START_STATES),
    ]
)

_UNQUOTED_PATTERN = '(?:[^",][^,]*)?'
_QUOTED_TAIL_PATTERN = f'(?:[^"]|"")*"{_UNQUOTED_PATTERN}'
_FIELD_PATTERN = f'(?:"{_QUOTED_TAIL_PATTERN}|{_UNQUOTED_PATTERN})'
_STRICT_FIELD_PATTERN = r'(?:"(?:[^"\r\x00]|"")*"|[^",\r\x00]*)'


def _match_lines(lines: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(lines, f"^{pattern}$"))


def _classify_lines(lines: pa.Array) -> np.ndarray:
    """Return four masks: strictly quoted record, ends in quotes if started outside, same if started inside, blank."""
    is_strict = _match_lines(
        lines, rf"{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*\r?"
    )
    opens_quote = ~is_strict
    opens_quote[~is_strict] = ~_match_lines(
        lines.filter(~is_strict), f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*"
    )
    return np.stack(
        [
            is_strict,
            opens_quote,
            ~_match_lines(lines, f"{_QUOTED_TAIL_PATTERN}(?:,{_FIELD_PATTERN})*"),
            _match_lines(lines, r"\r?"),
        ]
    )


def _count_fields(lines: pa.Array) -> np.ndarray:
    """Count the fields in each line as its unquoted commas plus one. Assumes strict quoting."""
    segments = pc.split_pattern(lines, '"')
    line_indices = np.asarray(pc.list_parent_indices(segments))
    is_unquoted = (
        np.arange(len(line_indices)) - np.asarray(segments.offsets)[line_indices]
    ) % 2 == 0
    return (
        np.bincount(
            line_indices,
            np.asarray(pc.count_substring(segments.values, ",")) * is_unquoted,
        ).astype(np.int64)
        + 1
    )


def _compute_line_states(
    line_flags: np.ndarray, records: int, is_open: bool
) -> pa.StructArray:
    """Return for each line the records started so far, whether it ends in quotes, and whether its record is multiline."""
    _, opens_quote, stays_open, is_blank = line_flags
    parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(1, len(opens_quote) + 1), 0)
    )
    open_after = np.append(is_open, opens_quote ^ parity)[last_reset] ^ parity
    open_before = np.append(is_open, open_after[:-1])
    columns = [
        records + np.cumsum(~open_before & ~is_blank),
        open_after,
        open_before | open_after,
    ]
    return pa.StructArray.from_arrays(columns, ["records", "is_open", "is_piece"])


def scan_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each line's index within its split and its quote state under both possible start states.

    The input is ``split`` and ``line`` pairs in file order. ``strict_fields`` is the field count of a line that is a
    complete, strictly quoted record, and 0 otherwise.
    """
    current_split = None
    for batch in batches:
        splits, line_flags, results = (
            np.asarray(batch.field("split")),
            _classify_lines(batch.field("line")),
            [],
        )
        strict_fields = _count_fields(batch.field("line")) * line_flags[0]
        for start, end in pairwise(
            [0, *(np.flatnonzero(splits[1:] != splits[:-1]) + 1), len(splits)]
        ):
            if splits[start] != current_split:
                current_split, line_offset, previous_states = (
                    splits[start],
                    0,
                    [(0, False), (0, True)],
                )
            states = [
                _compute_line_states(line_flags[:, start:end], *state)
                for state in previous_states
            ]
            columns = [
                line_offset + np.arange(end - start),
                strict_fields[start:end],
                *states,
            ]
            results.append(
                pa.StructArray.from_arrays(
                    columns, ["line_no", "strict_fields", *START_STATES]
                )
            )
            line_offset += end - start
            previous_states = [
                (state[-1]["records"].as_py(), state[-1]["is_open"].as_py())
                for state in states
            ]
        yield pa.concat_arrays(results)
