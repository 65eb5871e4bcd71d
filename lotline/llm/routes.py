"""Route packets to any number of partitions with a multi-stage shuffle that avoids single-record packets.

Writing one packet for each of a million partitions would defeat the purpose of batching, so each task writes to a
bounded number of groups of adjacent partitions. Relay stages merge each group's packets and split them into smaller
groups until every group is a single partition. Each relay stage adds a shuffle and multiplies the number of reachable
partitions by the fan-out.

Routing depends only on the record key, so a retried task sends the same records to each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotline.llm.arrays import find_run_offsets
from lotline.llm.packets import PACKET_SCHEMA, decode_packet, encode_packets

FAN_OUT = 512
# Approximate number of records a task decodes at a time, regardless of partition size.
MAX_BATCH_RECORDS = 1_000_000


def by_key(records: np.ndarray) -> np.ndarray:
    """Sort records by key in place. The first row holds the keys, as in a decoded packet."""
    order = np.argsort(records[0], kind="stable")
    for column in records:
        column[:] = column[order]
    return records


def summed_by_key(records: np.ndarray, dtype: np.dtype = np.int64) -> list[np.ndarray]:
    """Return the sorted distinct keys and per-key sums of the other columns, whose bits are read as ``dtype``."""
    keys, *columns = by_key(records)
    starts = find_run_offsets(keys)[:-1]
    return [
        keys[starts],
        *(
            np.add.reduceat(column.view(dtype), starts).view(np.int64)
            for column in columns
        ),
    ]


def _unpack_record_batches(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[np.ndarray]:
    """Decode consecutive packets into bounded-size record arrays, each from a single partition."""
    buffer = []
    num_buffered = 0
    current_partition = None

    def flush() -> np.ndarray:
        records = np.concatenate(buffer, axis=1)
        buffer.clear()
        return records

    for batch in batches:
        for partition, packet in zip(batch["part"].to_pylist(), batch["packet"]):
            if buffer and (
                partition != current_partition or num_buffered >= MAX_BATCH_RECORDS
            ):
                yield flush()
                num_buffered = 0
            buffer.append(decode_packet(packet.as_py(), num_columns))
            num_buffered = num_buffered + buffer[-1].shape[1]
            current_partition = partition
    if buffer:
        yield flush()


def map_partition_records(
    packets: DataFrame,
    num_columns: int,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each partition's records in bounded batches. Large partitions are split across tasks."""
    rebalanced = packets.hint("rebalance", "part").sortWithinPartitions("part")
    return rebalanced.mapInArrow(
        lambda batches: map(func, _unpack_record_batches(batches, num_columns)), schema
    )


@dataclass(frozen=True)
class PartitionRouter:
    """Routes records with ``columns`` columns to the partition that ``part_of`` computes from their keys.

    A single ``send`` call targets at most ``reach`` adjacent partitions. Relay stages apply ``merge``, which sorts
    records and may aggregate them. Neither ``reach`` nor ``fan_out`` affects what a partition receives in total.
    """

    part_of: Callable[[np.ndarray], np.ndarray]
    reach: int
    columns: int
    merge: Callable[[np.ndarray], Sequence[np.ndarray]]
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(
                f"A route has to branch at least two ways, not {self.fan_out}."
            )

    @property
    def widths(self) -> list[int]:
        """The number of partitions per group at each shuffle stage, ending with one."""
        widths = [-(-self.reach // self.fan_out)]
        while widths[-1] > 1:
            widths.append(-(-widths[-1] // self.fan_out))
        return widths

    def send(self, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Encode records as packets for the first shuffle stage. Keys should preferably be sorted."""
        return encode_packets(self.part_of(keys) // self.widths[0], keys, *columns)

    def relay(self, packets: DataFrame) -> DataFrame:
        """Reshuffle the output of ``send`` until each packet targets a single partition."""
        for width in self.widths[1:]:
            packets = map_partition_records(
                packets, self.columns, partial(self._cut, width)
            )
        return packets

    def _cut(self, width: int, records: np.ndarray) -> pa.RecordBatch:
        keys, *columns = self.merge(records)
        return encode_packets(self.part_of(keys) // width, keys, *columns)
