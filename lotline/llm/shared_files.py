"""Read and write files in shared storage directly from tasks, using fully qualified URIs."""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_arrays(uri: str, arrays: list[np.ndarray]) -> None:
    """Write arrays to an uncompressed Arrow IPC file. The write is atomic, so task retries are safe."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def memory_map_arrays(uri: str) -> list[np.ndarray]:
    """Return the saved arrays as views of a memory-mapped file. Files on non-local storage are read in full."""
    filesystem, path = resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(file.read_buffer()).get_batch(0).columns
        ]
