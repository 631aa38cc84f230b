"""Memory of the quality classifier."""

import random
import tracemalloc

import pyarrow as pa

from crashlake.llm import quality


def test_features_of_a_large_batch_take_little_memory():
    draw = random.Random(1)
    texts = ["".join(draw.choices("abcdefgh ", k=2000)) for _ in range(2000)]  # made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array([1] * len(texts), pa.int32()), pa.array(texts)], ["good", "text"])
    list(quality._feature_rows(iter([batch.slice(0, 5)])))  # tables that are made once
    tracemalloc.start()
    found = 0
    for part in quality._feature_rows(iter([batch])):
        found += len(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(texts) and peak < 40e6
