"""Tests that routing delivers every record to its partition, with packet count and size bounded as partitions grow."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.packets import PACKET_SCHEMA, decode_packet, encode_packets
from lotline.llm.routes import (
    FAN_OUT,
    MAX_BATCH_RECORDS,
    PartitionRouter,
    by_key,
    map_partition_records,
    summed_by_key,
)

KEY_SPACE_SIZE = 1 << 40


def by_range(
    num_partitions: int, merge=summed_by_key, fan_out: int = FAN_OUT
) -> PartitionRouter:
    range_width = -(-KEY_SPACE_SIZE // num_partitions)
    return PartitionRouter(
        lambda keys: keys // range_width, num_partitions, 2, merge, fan_out
    )


def collect_routed_records(
    spark, router: PartitionRouter, blocks: list[np.ndarray]
) -> list[tuple]:
    block_ids_df = spark.range(len(blocks), numPartitions=1)
    packets_df = block_ids_df.mapInArrow(
        lambda batches: (
            router.send(*blocks[n]) for batch in batches for n in batch[0].to_pylist()
        ),
        PACKET_SCHEMA,
    )
    rows = router.relay(packets_df).collect()
    return [
        (row.part, *record)
        for row in rows
        for record in decode_packet(row.packet, 2).T.tolist()
    ]


@pytest.mark.parametrize(
    ("parts", "widths"),
    [(1, [1]), (512, [1]), (513, [2, 1]), (20_000_000, [39_063, 77, 1])],
)
def test_each_shuffle_multiplies_reachable_partitions(parts, widths):
    assert by_range(parts).widths == widths


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="two ways"):
        by_range(10, fan_out=1)


@pytest.mark.parametrize("parts", [7_000, 20_000_000])
def test_encoded_block_size_is_nearly_independent_of_partition_count(parts):
    block = np.unique(
        np.random.default_rng(0).integers(KEY_SPACE_SIZE, size=800_000),
        return_counts=True,
    )
    baseline_packets = by_range(120).send(*block)
    packets = by_range(parts).send(*block)
    assert len(packets) <= FAN_OUT and packets.nbytes < 1.1 * baseline_packets.nbytes


def test_relay_delivers_each_record_exactly_once(spark):
    router = by_range(50, by_key, fan_out=4)
    rng = np.random.default_rng(1)
    blocks = [
        rng.integers(KEY_SPACE_SIZE, size=(2, size)) for size in (0, 1, 300, 500)
    ] * 2
    expected = [
        (router.part_of(key), key, value)
        for block in blocks
        for key, value in block.T.tolist()
    ]
    assert Counter(collect_routed_records(spark, router, blocks)) == Counter(expected)


def test_relay_partially_aggregates_float_values(spark):
    router = by_range(9, partial(summed_by_key, dtype=np.float64), fan_out=3)
    keys = np.arange(0, KEY_SPACE_SIZE, KEY_SPACE_SIZE // 20)
    records = collect_routed_records(
        spark, router, [(keys, np.full(len(keys), 0.25).view(np.int64))] * 6
    )
    totals = Counter()
    for _, key, bits in records:
        totals[key] += np.int64(bits).view(np.float64)
    assert totals == dict.fromkeys(keys.tolist(), 1.5) and len(records) < 6 * len(keys)


def test_large_partition_is_decoded_in_bounded_batches(spark):
    packet_size = MAX_BATCH_RECORDS // 2
    packet_batches = [
        encode_packets(np.full(packet_size, partition), np.arange(packet_size))
        for partition in (0, 0, 0, 0, 0, 1)
    ]
    packets_df = spark.createDataFrame(
        pa.Table.from_batches(packet_batches), PACKET_SCHEMA
    )
    sizes_df = map_partition_records(
        packets_df,
        1,
        lambda records: pa.record_batch({"n": [records.shape[1]]}),
        "n bigint",
    )
    batch_sizes = [row.n for row in sizes_df.collect()]
    assert sum(batch_sizes) == 6 * packet_size and max(batch_sizes) <= MAX_BATCH_RECORDS
