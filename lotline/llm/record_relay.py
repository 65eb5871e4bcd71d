"""Shuffle fixed-width records to millions of partitions, in packets large enough to compress well.

With up to ``fan_out`` partitions, a task writes one packet per partition. Above that, it writes one packet per group,
with about sqrt(partitions) groups. A second stage merges each group's packets in bounded chunks and splits them by
partition. This costs an extra shuffle, but packets per task grow only with the square root of the partition count.

Each record carries its partition id, so a retried task sends the same records to each partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lotline.llm.packets import decompress_rows, encode_record_packets

# Approximate break-even point, where the overhead of tiny packets matches the cost of a second shuffle.
FAN_OUT = 32_768
MAX_LOAD_BYTES = 16 << 20


def _partitioned_dtype(record_dtype: np.dtype) -> np.dtype:
    return np.dtype([("part", "i8"), ("record", record_dtype)])


def loads(
    batches: Iterator[pa.RecordBatch],
    key_cols: Sequence[str],
    limit: int = MAX_LOAD_BYTES,
) -> Iterator[tuple]:
    """Yield ``(key, packets)`` for consecutive rows with equal keys, in chunks of about ``limit`` uncompressed bytes."""
    buffer, buffered_bytes, current_key = [], 0, None
    for batch in batches:
        for key, packet in zip(
            batch.select(key_cols).to_pylist(), batch["packet"].to_pylist()
        ):
            if buffer and (key != current_key or buffered_bytes >= limit):
                yield current_key, buffer
                buffer, buffered_bytes = [], 0
            buffer.append(packet)
            buffered_bytes = buffered_bytes + zstandard.frame_content_size(packet)
            current_key = key
    if buffer:
        yield current_key, buffer


@dataclass(frozen=True)
class RecordShuffle:
    """A shuffle to roughly ``parts`` partitions. Neither ``parts`` nor ``fan_out`` affects a partition's contents."""

    parts: int
    fan_out: int = FAN_OUT

    def send(self, partition_ids: np.ndarray, records: np.ndarray) -> pa.Table:
        """Encode records as packets for the first shuffle stage."""
        if self.parts <= self.fan_out:
            return encode_record_packets(partition_ids, records)
        tagged_records = np.empty(len(records), _partitioned_dtype(records.dtype))
        tagged_records["part"], tagged_records["record"] = partition_ids, records
        return encode_record_packets(
            tagged_records["part"] % isqrt(self.parts), tagged_records
        )

    def deliver(
        self, packets_df: DataFrame, get_dtype: Callable[..., np.dtype]
    ) -> DataFrame:
        """Convert the output of ``send`` to per-partition packets in the ``encode_record_packets`` format.

        Extra columns are preserved, and their values are passed to ``get_dtype`` to determine the record dtype.
        """
        if self.parts <= self.fan_out:
            return packets_df
        extra_cols = packets_df.drop("part", "packet").columns
        key_cols = ["part", *extra_cols]

        def split_by_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, chunk in loads(batches, key_cols):
                dtype = _partitioned_dtype(
                    get_dtype(*(key[name] for name in extra_cols))
                )
                tagged_records = decompress_rows(
                    pa.chunked_array([chunk], pa.binary()), dtype
                )
                packets = encode_record_packets(
                    tagged_records["part"], tagged_records["record"]
                )
                for name in extra_cols:
                    packets = packets.append_column(
                        name, pa.repeat(key[name], len(packets))
                    )
                yield from packets.to_batches()

        return (
            packets_df.hint("rebalance", "part")
            .sortWithinPartitions(*key_cols)
            .mapInArrow(split_by_partition, packets_df.schema)
        )
