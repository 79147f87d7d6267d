"""What a task holds at once while it reads many texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from pitchline.llm import near_text, templates


def _peak_mb(run, batch: pa.RecordBatch) -> float:
    tracemalloc.start()
    try:
        for _ in run(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_large_batches_are_read_in_small_parts():
    draw = random.Random(3)  # made-up texts, 7 MB in all
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(5000)]
    texts = pa.array([" ".join(draw.choices(words, k=150)) for _ in range(8000)])
    signed = pa.RecordBatch.from_arrays([pa.array(range(8000)), texts], ["doc_id", "text"])
    assert _peak_mb(near_text._signatures(5), signed) < 30
    windows = templates._text_windows(templates.window_forms(set(range(3, 60))), np.zeros(1 << templates.FILTER_BITS - 3, np.uint8))
    assert _peak_mb(windows, pa.RecordBatch.from_arrays([texts], ["text"])) < 200
