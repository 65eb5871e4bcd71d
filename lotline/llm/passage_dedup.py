"""Exact substring deduplication across a corpus, using longest previous factors over sorted suffixes.

A byte is removed if it is part of a ``min_bytes``-long substring that also starts earlier, either in a document with
a smaller id or earlier in the same document, so the first occurrence is kept. Matches never cross document
boundaries and are always evaluated against the original input.

The suffix array is sharded and built only for candidate duplicates:

1. Documents are hash-partitioned into blocks, whose suffixes are grouped into ``fragments``. Suffixes with a common
   prefix of ``min_bytes`` share an anchor, so anchors are counted and only fragments with a repeated anchor are
   shuffled, partitioned by anchor.
2. Each shard sorts the first suffix of every fragment. If its previous factor covers the fragment, the whole fragment
   is a duplicate. The shard then sorts every suffix of the remaining fragments. Blocks also run the first step
   locally to drop duplicates before the shuffle.
3. A hot anchor, such as one at the edge of common boilerplate, is salted across many shards. Its suffixes that have
   no earlier match in their shard are shuffled again, keyed by their full window.

Hashes are used only for partitioning; matching compares bytes. Nothing is broadcast or collected, and the texts are
shuffled once. A Python worker holds one block or shard at a time. With very many partitions, records are shuffled
through an intermediate relay stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    slices,
)
from lotline.llm.fragments import (
    MIN_WINDOW_BYTES,
    find_fragments,
    fragment_width,
    hash_rows,
    to_padded_rows,
)
from lotline.llm.packets import PACKET_SCHEMA, decompress_rows
from lotline.llm.previous_factors import longest_previous_factors
from lotline.llm.record_relay import FAN_OUT, RecordShuffle
from lotline.llm.texts import estimate_partition_count, struct_array

MIN_MATCH_BYTES = 100
BLOCK_BYTES = 8 << 20
# An anchor gets one salt bucket per this many fragments.
HOT_ANCHOR_THRESHOLD = 4_096

# Approximate amount of suffix text sorted per batch.
_SORT_BYTES = 12 << 20
_MAX_ID = np.iinfo(np.int64).max
_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("count", "i8"), ("block", "i4")])
_SPAN_DTYPE = np.dtype([("start", "u4"), ("length", "u4")])
# Each row holds fragments for a shard or, if ``settled`` is true, spans to remove from a block.
_MESSAGE_SCHEMA = f"{PACKET_SCHEMA}, settled boolean"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def _sort_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort a block into corpus order, identically in every pass, and return it with its text bytes and offsets."""
    block = block.sort_by(
        [(name, "ascending") for name in ("doc_id", "checksum", "text")]
    )
    return block, *flatten_binary(block["text"].combine_chunks())


def _build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def _concat_messages(mail: Iterable[pa.Table]) -> pa.Table:
    empty_table = pa.schema(
        {"part": pa.int64(), "packet": pa.binary(), "settled": pa.bool_()}
    ).empty_table()
    return pa.concat_tables([empty_table, *mail])


@dataclass(frozen=True)
class _PassageMatcher:
    """Per-block and per-shard stages for finding matches of at least ``window`` bytes."""

    window: int
    shards: int
    crowd: int
    relay: RecordShuffle

    @property
    def layout(self) -> np.dtype:
        """The dtype of a shuffled fragment: corpus position, salt bucket count (``spread``), anchor and bytes."""
        position_fields = [
            ("doc_id", "i8"),
            ("checksum", "u4"),
            ("start", "u4"),
            ("block", "i4"),
        ]
        content_fields = [
            ("anchor", "u8"),
            ("length", "i4"),
            ("text", "u1", fragment_width(self.window)),
        ]
        return np.dtype([*position_fields, ("spread", "u4"), *content_fields])

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Count each distinct anchor in a block. The count records are small, so they use fewer shards."""
        anchors = np.sort(find_fragments(*_sort_block(block)[1:], self.window).anchors)
        offsets = find_run_offsets(anchors)
        anchor_counts = _build_records(
            _ANCHOR_DTYPE,
            anchor=anchors[offsets[:-1]],
            count=np.diff(offsets),
            block=block["block"][0].as_py(),
        )
        return self.relay.send(
            anchor_counts["anchor"] % -(-self.shards // 4), anchor_counts
        )

    def repeated_anchors(self, packets: pa.Table) -> pa.Table:
        """Send each block those of its anchors that occur more than once in the corpus, with their global counts."""
        anchors = decompress_rows(packets["packet"], _ANCHOR_DTYPE)
        anchors = anchors.take(np.argsort(anchors["anchor"]))
        offsets = find_run_offsets(anchors["anchor"])
        anchors["count"] = np.repeat(
            np.add.reduceat(anchors["count"], offsets[:-1]), np.diff(offsets)
        )
        repeated = anchors.compress(anchors["count"] > 1)
        return self.relay.send(repeated["block"], repeated)

    def send_fragments(self, block: pa.Table, packets: pa.Table) -> Iterator[pa.Table]:
        """Emit a block's fragments that have repeated anchors. Duplicates found locally become removal spans."""
        repeated = decompress_rows(packets["packet"], _ANCHOR_DTYPE)
        block, data, doc_offsets = _sort_block(block)
        all_fragments = find_fragments(data, doc_offsets, self.window)
        anchor_indices = (
            pc.index_in(all_fragments.anchors, pa.array(repeated["anchor"]))
            .fill_null(-1)
            .to_numpy()
        )
        candidates = np.flatnonzero(anchor_indices >= 0)
        width = fragment_width(self.window)
        for chunk in slices(np.full(len(candidates), width), _SORT_BYTES):
            starts, lengths, anchors = (
                column[candidates[chunk]] for column in all_fragments
            )
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            fragments = _build_records(
                self.layout,
                doc_id=block["doc_id"].fill_null(_MAX_ID).to_numpy()[doc_indices],
                checksum=block["checksum"].to_numpy()[doc_indices],
                start=starts,
                block=block["block"][0].as_py(),
                spread=-(
                    -repeated["count"][anchor_indices[candidates[chunk]]] // self.crowd
                ),
                anchor=anchors,
                length=lengths,
                text=to_padded_rows(data, starts, lengths, width),
            )
            removals, fragments = self._settle_whole(fragments)
            yield removals
            # Salt by block group, so even identical fragments of a hot anchor are grouped from at most ``crowd`` blocks.
            yield self._mail(
                self._address(fragments, fragments["block"] // self.crowd)
                % self.shards,
                fragments,
            )

    def settle(self, mail: pa.Table) -> Iterator[pa.Table]:
        """Resolve a shard's fragments into removal spans and forward unresolved windows to the next round."""
        spans = decompress_rows(mail["packet"].filter(mail["settled"]), _SPAN_DTYPE)
        yield self._mail(np.full(len(spans), mail["part"][0].as_py()), spans)
        fragments = decompress_rows(
            mail["packet"].filter(pc.invert(mail["settled"])), self.layout
        )
        fragments = fragments.take(
            np.lexsort([fragments[name] for name in ("start", "checksum", "doc_id")])
        )
        removals, fragments = self._settle_whole(fragments)
        yield removals

        # The stable sort preserves corpus order within each anchor, and matches never span different anchors.
        fragments = fragments.take(np.argsort(fragments["anchor"], kind="stable"))
        sizes = np.diff(find_run_offsets(fragments["anchor"]))
        shares_unsalted_anchor = np.repeat(sizes > 1, sizes) & (
            fragments["spread"] == 1
        )
        unsalted = fragments.compress(shares_unsalted_anchor)
        salted = fragments.compress(fragments["spread"] > 1)
        for group, offsets in (
            (unsalted, find_run_offsets(unsalted["anchor"])),
            (salted, np.arange(len(salted) + 1)),
        ):
            suffix_bytes = (
                sizes_to_offsets(group["length"] - self.window + 1) * self.window
            )
            for chunk in slices(np.diff(suffix_bytes[offsets]), _SORT_BYTES):
                yield from self._settle_suffixes(
                    group[offsets[chunk.start] : offsets[chunk.stop]]
                )

    def _mail(self, partition_ids: np.ndarray, records: np.ndarray) -> pa.Table:
        packets = self.relay.send(partition_ids, records)
        return packets.append_column(
            "settled", pa.repeat(records.dtype == _SPAN_DTYPE, len(packets))
        )

    def _removals(
        self,
        fragments: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray | int,
        lengths: np.ndarray,
    ) -> pa.Table:
        """Build removal spans within the selected fragments, partitioned by source block."""
        spans = _build_records(
            _SPAN_DTYPE, start=fragments["start"][rows] + offsets, length=lengths
        )
        return self._mail(fragments["block"][rows], spans)

    def _address(self, fragments: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each fragment's partition key: its anchor plus a bucket derived from its bytes and salt."""
        partition_keys = fragments["anchor"].copy()
        hot_rows = np.flatnonzero(fragments["spread"] > 1)
        salted_hashes = hash_rows(fragments["text"][hot_rows]) + salts[hot_rows].astype(
            np.uint64
        )
        partition_keys[hot_rows] += salted_hashes % fragments["spread"][hot_rows]
        return partition_keys

    def _settle_whole(self, fragments: np.ndarray) -> tuple[pa.Table, np.ndarray]:
        """Drop fragments covered by an earlier one, as no match needs them. Return their removal spans and the rest."""
        is_duplicate = (
            longest_previous_factors(
                fragments["text"], fragments["length"], self.window
            )
            == fragments["length"]
        )
        return self._removals(
            fragments, is_duplicate, 0, fragments["length"][is_duplicate]
        ), fragments.compress(~is_duplicate)

    def _settle_suffixes(self, fragments: np.ndarray) -> Iterator[pa.Table]:
        """Sort all fragment suffixes by their window and emit removal spans for windows with a previous factor."""
        counts = fragments["length"] - self.window + 1
        rows = np.repeat(np.arange(len(fragments)), counts)
        offsets = concat_ranges(0, counts)
        windows = sliding_window_view(fragments["text"], self.window, axis=1)[
            rows, offsets
        ]
        is_duplicate = (
            longest_previous_factors(
                windows, np.full(len(rows), self.window), self.window
            )
            > 0
        )
        run_offsets = find_run_offsets(2 * rows + is_duplicate)
        run_starts, run_lengths = (
            column[is_duplicate[run_offsets[:-1]]]
            for column in (run_offsets[:-1], np.diff(run_offsets))
        )
        yield self._removals(
            fragments,
            rows[run_starts],
            offsets[run_starts],
            run_lengths + self.window - 1,
        )

        unresolved = np.flatnonzero(~is_duplicate & (fragments["spread"][rows] > 1))
        single_windows = fragments.take(rows[unresolved])
        single_windows["start"] += offsets[unresolved].astype(np.uint32)
        single_windows["length"], single_windows["text"] = self.window, 0
        single_windows["text"][:, : self.window] = windows[unresolved]
        partition_keys = self._address(single_windows, np.zeros(len(single_windows)))
        # A spread of 0 marks a single window, which either matches in full or not at all.
        single_windows["spread"] = 0
        yield self._mail(partition_keys, single_windows)


def _cut(block: pa.Table, mail: pa.Table) -> pa.Table:
    """Merge a block's removal spans and delete them from its texts."""
    block, data, doc_offsets = _sort_block(block)
    spans = decompress_rows(mail["packet"], _SPAN_DTYPE)
    spans = spans.take(np.argsort(spans["start"]))
    starts = spans["start"].astype(np.int64)
    ends = np.maximum.accumulate(starts + spans["length"])
    doc_indices = np.searchsorted(doc_offsets, starts, "right")
    run_offsets = find_run_offsets(np.cumsum(starts > np.roll(ends, 1)) + doc_indices)
    starts = starts[run_offsets[:-1]]
    ends = ends[run_offsets[1:] - 1]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    columns = {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(doc_offsets),
        "removed": to_list_array(
            struct_array(start=starts - doc_starts, end=ends - doc_starts), span_offsets
        ),
        "kept": to_binary_array(
            data[keep_mask], doc_offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    }
    return pa.table(columns)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes for each row of ``docs``.

    Text is processed as UTF-8 bytes, so a span boundary may split a character. Null text is treated as empty, and text
    is never truncated. Null ids sort last. Rows with the same id are ordered by the CRC-32 of their text, and one of
    any identical rows counts as the first occurrence. Empty input gives an empty result, and extra columns are
    ignored. ``block_bytes``, ``crowd`` (the hot anchor threshold) and ``fan_out`` do not affect the result.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(
            f"A passage has at least {MIN_WINDOW_BYTES} bytes, not {min_bytes}."
        )
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text.alias("text")
    ).withColumn("checksum", F.crc32("text"))
    shuffle = RecordShuffle(estimate_partition_count(docs, block_bytes), fan_out)
    matcher = _PassageMatcher(min_bytes, shuffle.parts, crowd, shuffle)
    blocks = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "checksum"), F.lit(matcher.shards))
    ).groupBy("block")

    def group_by_partition(packets_df: DataFrame, dtype: np.dtype) -> GroupedData:
        return shuffle.deliver(
            packets_df, lambda settled=False: _SPAN_DTYPE if settled else dtype
        ).groupBy("part")

    anchors_df = blocks.applyInArrow(
        lambda block: matcher.count_anchors(block), PACKET_SCHEMA
    )
    repeated_df = group_by_partition(anchors_df, _ANCHOR_DTYPE).applyInArrow(
        lambda packets: matcher.repeated_anchors(packets), PACKET_SCHEMA
    )
    cogrouped = blocks.cogroup(group_by_partition(repeated_df, _ANCHOR_DTYPE))
    messages_df = cogrouped.applyInArrow(
        lambda block, packets: _concat_messages(matcher.send_fragments(block, packets)),
        _MESSAGE_SCHEMA,
    )
    for _ in ("by anchor", "by window"):
        messages_df = group_by_partition(messages_df, matcher.layout).applyInArrow(
            lambda shard: _concat_messages(matcher.settle(shard)), _MESSAGE_SCHEMA
        )
    return blocks.cogroup(group_by_partition(messages_df, matcher.layout)).applyInArrow(
        _cut, _RESULT_SCHEMA
    )
