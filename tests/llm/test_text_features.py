"""Features of texts take bounded memory. The texts are made up for the test."""

import tracemalloc

import pyarrow as pa

from coursepulse.llm.text_features import feature_numbers


def test_memory_for_features_stays_small_on_large_batches():
    texts = pa.array(["some plain words that are said again and again " * 80] * 2000)  # 7.5 MB
    tracemalloc.start()
    try:
        assert len(feature_numbers.func(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
