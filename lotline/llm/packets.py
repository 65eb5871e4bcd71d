"""Batch small records into compressed rows (packets), so billions can be shuffled at a few bytes per record.

With one row per record, the n-grams of a corpus would take about ten times the corpus size on disk.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from lotline.llm.arrays import flatten_binary, find_run_offsets

PACKET_SCHEMA = "part bigint, packet binary"


def encode_packets(
    partition_ids: np.ndarray, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Encode records as one packet per partition. All columns must be 64-bit integers; sorted keys compress best."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    offsets = find_run_offsets(partition_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    packets = []
    for start, end in pairwise(offsets):
        rows, stream = order[start:end], compressor.compressobj()
        chunks = []
        for column in (
            np.diff(keys[rows], prepend=0),
            *(column[rows] for column in columns),
        ):
            # Bytes of the same significance are similar, so compress each byte plane as a separate block.
            for plane in column.view(np.uint8).reshape(-1, 8).T:
                chunks += [
                    stream.compress(plane.copy()),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
        packets.append(b"".join([*chunks, stream.flush()]))
    return pa.record_batch(
        {
            "part": partition_ids[order[offsets[:-1]]].astype(np.int64),
            "packet": pa.array(packets, "binary"),
        }
    )


def decode_packet(packet: bytes, num_columns: int) -> np.ndarray:
    """Decode a packet into a matrix with one row per column, keys first. An empty packet has no records."""
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packet), np.uint8
    )
    records = np.empty((num_columns, len(planes) // (8 * num_columns), 8), np.uint8)
    for byte_index, plane in enumerate(
        planes.reshape(num_columns, 8, -1).transpose(1, 0, 2)
    ):
        records[:, :, byte_index] = plane
    records = records.view(np.int64)[:, :, 0]
    np.cumsum(records[0], out=records[0])
    return records


def compress_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compress each row of a flat array into one binary value. A single call per row keeps small rows cheap."""
    compress = zstandard.ZstdCompressor(level=1).compress
    data = memoryview(values.view(np.uint8))
    rows = [
        compress(data[start:end])
        for start, end in pairwise((offsets * values.itemsize).tolist())
    ]
    return pa.array(rows, pa.binary())


def decompress_rows(column: pa.ChunkedArray, dtype: np.dtype = np.uint8) -> np.ndarray:
    """Decompress rows produced by ``compress_rows`` into one concatenated array."""
    frames = flatten_binary(column.combine_chunks())[0]
    return np.frombuffer(
        zstandard.ZstdDecompressor()
        .stream_reader(frames, read_across_frames=True)
        .read(),
        dtype,
    )


def encode_record_packets(partition_ids: np.ndarray, records: np.ndarray) -> pa.Table:
    """Encode records of any fixed-width dtype as one packet per partition. Decode with ``decompress_rows``."""
    order = np.argsort(partition_ids, kind="stable")
    offsets = find_run_offsets(partition_ids[order])
    packets = compress_rows(records.take(order), offsets)
    return pa.table(
        {"part": partition_ids[order[offsets[:-1]]].astype(np.int64), "packet": packets}
    )
