"""Tests for releasing Arrow memory on the worker when a task finishes."""

from unittest.mock import Mock

import pyarrow as pa

from refinery.llm import arrays


def test_releases_memory_after_last_batch(monkeypatch):
    pools = {"default_memory_pool": Mock(), "system_memory_pool": Mock()}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    batch = pa.record_batch({"text": ["a"]})
    batches = arrays.releasing(arrays.slices)(iter([batch, batch]))
    assert next(batches) == batch
    assert [pool.release_unused.call_count for pool in pools.values()] == [0, 0]
    assert list(batches) == [batch]
    assert [pool.release_unused.call_count for pool in pools.values()] == [1, 1]
