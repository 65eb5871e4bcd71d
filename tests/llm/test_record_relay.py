"""Test that RecordShuffle routes every record to its partition, using few packets at any partition count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.packets import decompress_rows, encode_record_packets
from lotline.llm.record_relay import RecordShuffle, loads

RECORD_DTYPE = np.dtype([("hash", "u8"), ("count", "i4")])


def some_records(count: int) -> np.ndarray:
    records = np.ones(count, RECORD_DTYPE)
    records["hash"] = np.random.default_rng(0).integers(
        2**64, size=count, dtype=np.uint64
    )
    return records


@pytest.mark.parametrize(
    ("fan_out", "sizes"), [(50, [300]), (4, [0, 1, 300, 300]), (4, [0])]
)
def test_shuffle_delivers_each_record_exactly_once(spark, fan_out, sizes):
    shuffle = RecordShuffle(50, fan_out)
    blocks = list(map(some_records, sizes))
    dtype = RECORD_DTYPE
    packets_df = spark.createDataFrame(
        pa.concat_tables(shuffle.send(block["hash"] % 50, block) for block in blocks)
    )
    shuffled = shuffle.deliver(packets_df, lambda: dtype).toArrow()
    decoded = [
        decompress_rows(shuffled["packet"][row : row + 1], RECORD_DTYPE).tolist()
        for row in range(len(shuffled))
    ]
    actual = [
        (partition_id, record)
        for partition_id, records in zip(shuffled["part"].to_pylist(), decoded)
        for record in records
    ]
    assert Counter(actual) == Counter(
        (record[0] % 50, record) for block in blocks for record in block.tolist()
    )


def test_packet_count_stays_small_with_millions_of_partitions():
    records = some_records(300_000)
    partition_ids = records["hash"] % 9_000_000
    multistage_packets = RecordShuffle(9_000_000).send(partition_ids, records)
    direct_packets = encode_record_packets(partition_ids, records)
    assert (
        len(multistage_packets) == 3_000
        and 2 * multistage_packets.nbytes < direct_packets.nbytes
    )


def test_batches_are_bounded_by_uncompressed_size_and_never_mix_groups():
    packet_tables = [
        encode_record_packets(np.full(1_000, partition_id), np.zeros(1_000, np.int64))
        for partition_id in (0, 0, 0, 0, 0, 1)
    ]
    batches = loads(
        iter(pa.concat_tables(packet_tables).to_batches()), ["part"], limit=16_000
    )
    assert [(key["part"], len(packets)) for key, packets in batches] == [
        (0, 2),
        (0, 2),
        (0, 1),
        (1, 1),
    ]
