"""Release unused memory to the operating system after training on the driver."""

import ctypes
import gc
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release memory cached by the Arrow and NumPy allocators. Neither can reuse the other's cache, so they add up."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
