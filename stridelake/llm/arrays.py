"""Vectorised building blocks for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs whose first elements are marked."""
    starts = np.flatnonzero(first)
    return starts, np.diff(starts, append=len(first))


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that looks random: the output function of SplitMix64."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def _doubling_shifts(width: int) -> Iterator[int]:
    """The shifts by which windows of one element grow into windows of `width`, at most doubling each time."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive values."""
    hashes = values.astype(np.uint64)
    for shift, factor in zip(_doubling_shifts(width), mix64(np.arange(64)) | 1):
        hashes = hashes[:-shift] * factor + hashes[shift:]
    return mix64(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A small integer for every `width` consecutive codes, the same exactly for equal windows."""
    for shift in _doubling_shifts(width):
        codes, _ = factorize(
            pa.array(codes[:-shift].astype(np.int64) << 32 | codes[shift:])
        )
    return codes


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def factorize(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The position of each value among the distinct values, and those in order of appearance."""
    encoded = to_contiguous_array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that part them."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The runs of anything but ASCII white space in all texts, and how many of them each text has."""
    pieces = pc.ascii_split_whitespace(to_contiguous_array(texts))
    filled = pc.not_equal(pieces.values, "")
    so_far = lengths_to_offsets(filled.to_numpy(zero_copy_only=False))
    return pieces.values.filter(filled), np.diff(so_far[pieces.offsets.to_numpy()])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    data, offsets = flatten_bytes(strings)
    lengths = np.diff(offsets)
    eight_bytes_at = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    counts = lengths // 8 + 1
    skipped = 8 * concat_ranges(0, counts)
    left = np.repeat(lengths, counts) - skipped
    blocks = (
        eight_bytes_at[np.repeat(offsets[:-1], counts) + skipped]
        & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    )
    return np.add.reduceat(
        mix64(blocks + left.astype(np.uint64) * _GOLDEN_RATIO),
        lengths_to_offsets(counts)[:-1],
    )
