"""A Bloom filter of bounded size that screens 64-bit keys before they are shuffled.

A key that was put in always passes; another one passes rarely while the filter
has room. Whatever follows must therefore check the keys that pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.frames import shuffles_removed

MIN_BITS, MAX_BITS = 1 << 23, 1 << 26
BITS_PER_KEY = 64
#: Each probe takes its place in the filter from other bits of the key.
PROBES = (0, 19, 38)


def key_screen(keys: DataFrame, count: int) -> np.ndarray:
    """The filter (8 MiB at most) of the only column of ``keys``, which has about ``count`` rows."""
    bits = min(max(1 << (count * BITS_PER_KEY).bit_length(), MIN_BITS), MAX_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(bits // 64, np.uint64)
        for batch in batches:
            for probe in PROBES:
                slots = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(probe) & np.uint64(bits - 1)
                np.bitwise_or.at(words, slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63)))
        found = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(words[found].view(np.int64))], ["word", "bits"])

    with shuffles_removed(keys.sparkSession):
        merged = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return words


def passes(screen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` may have been put in."""
    found = np.ones(keys.shape, bool)
    for probe in PROBES:
        slots = keys[found] >> np.uint64(probe) & np.uint64(len(screen) * 64 - 1)
        found[found] = screen[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) > 0
    return found
