import os

import pyarrow as pa

from martwright.llm.words import slices


def resident_mb():
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_freed_memory_is_given_back_after_each_batch():
    blocks = [b"x" * 999 + bytes([i % 256]) for i in range(200_000)]
    # the last block stays, so that the memory before it is not returned by itself
    last = blocks.pop()
    del blocks
    before = resident_mb()
    batch = pa.RecordBatch.from_pydict({"text": ["some words", None, ""]})
    assert pa.Table.from_batches(slices(iter([batch]), "text")).to_batches()[0].num_rows == 3
    assert resident_mb() < before - 100 and len(last) == 1000
