"""Minimal perfect hashing of 64-bit keys using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets averaging two keys each. Each bucket stores one integer, its pilot, that maps all its keys
to free slots. As a result, `n` keys fill exactly `n` slots, and a lookup reads a single pilot.
"""

from __future__ import annotations

import itertools

import numpy as np

from stridelake.llm import arrays

PILOT_DTYPE = np.dtype("<i4")


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return a well-mixed fingerprint for each key. Fingerprints never collide, so comparing them is exact."""
    return arrays.mix64(keys)


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `n_keys` keys."""
    return n_keys // 2 + 1


def compute_buckets(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each fingerprint, which is also the index of its pilot."""
    return (arrays.mix64(fingerprints) % bucket_count(n_keys)).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its pilot. A negative pilot directly encodes a single-key bucket's slot."""
    hashed_slots = (arrays.mix64(fingerprints ^ arrays.mix64(pilots)) % n_keys).astype(
        np.int64
    )
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots that map each fingerprint to its own slot. The fingerprints must be unique."""
    n_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < n_keys:
        raise ValueError("keys must differ")
    buckets = compute_buckets(fingerprints, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    sorted_by_bucket = fingerprints[np.argsort(buckets, kind="stable")]
    offsets = arrays.lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)

    # Place the largest buckets first, while most slots are free. Buckets of equal size try each pilot in one batch.
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        candidate_pilots = itertools.count()
        while len(pending):
            pilots[pending] = next(candidate_pilots)
            slots = compute_slots(
                sorted_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_placed = (
                is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_placed]] = True
            pending = pending[~is_placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
