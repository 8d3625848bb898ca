"""Tests for serialising Python values to compressed bytes."""

import numpy as np
import pyarrow as pa

from curvefold.plans.bounded import pack, unpack


def test_unpack_allocates_single_buffer():
    values = np.random.default_rng(1).integers(30, size=500_000)
    packed = pack(values)
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()
    restored = unpack(bytearray(packed))
    assert pool.total_bytes_allocated() - bytes_before < 1.1 * values.nbytes
    assert (restored == values).all() and restored.flags.writeable
    assert len(packed) < values.nbytes / 2
