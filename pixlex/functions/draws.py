"""Seeded random sampling that is deterministic per row key, regardless of partitioning or task retries.

Weighted sampling uses exponential arrival times (Efraimidis and Spirakis, 2006): each row's time is an exponential
variate divided by its weight, so the earliest row is selected with probability proportional to its weight. Repeated
arrivals, taken in time order, are independent samples with replacement.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, log, shiftrightunsigned, xxhash64

FRACTION_BITS = 52


def seeded_hash(key_columns: Sequence[str], seed: int) -> Column:
    """Return a seeded 64-bit hash of ``key_columns``."""
    return xxhash64(lit(seed).cast("long"), *key_columns)


def exponential_variate(key_columns: Sequence[str], seed: int) -> Column:
    """Return a standard exponential variate for each distinct value of ``key_columns``."""
    bits = shiftrightunsigned(seeded_hash(key_columns, seed), 64 - FRACTION_BITS)
    return -log((bits.cast("double") + 0.5) / float(1 << FRACTION_BITS))


def splitmix64(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash each integer key to 64 bits with the SplitMix64 finalizer."""
    bits = keys.astype(np.uint64) + np.uint64(
        (salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    )
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def exponential_variates(keys: np.ndarray, salt: int) -> np.ndarray:
    """Return a standard exponential variate for each integer key, independent across salts."""
    bits = splitmix64(keys, salt) >> np.uint64(64 - FRACTION_BITS)
    return -np.log((bits + 0.5) / (1 << FRACTION_BITS))


def generate_arrivals(
    first_times: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[float, int]]:
    """Yield (time, row) arrivals indefinitely in time order, starting from each row's first arrival time."""
    heap = sorted((time, row) for row, time in enumerate(first_times.tolist()))
    while heap:
        time, row = heap[0]
        yield time, row
        heapq.heapreplace(heap, (time + rng.exponential() / weights[row], row))
