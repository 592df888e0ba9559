"""Vectorized text operations on flat NumPy arrays, avoiding per-word and per-character loops.

Throughout, `bounds` holds n + 1 ascending offsets that split a flat array into n runs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# The standard Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 2**20
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive run lengths to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of runs in which all of the parallel key arrays are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(lengths.sum()) - lengths_to_bounds(lengths)[:-1].repeat(lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = _SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most `max_bytes` of `column`, plus one whole value."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_bounds(end_offsets // max_bytes)):
            yield batch.slice(start, end - start)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value bounds of a string or binary array with no nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def isin_bytes(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of `data` that are in `target_bytes`."""
    lookup_table = bytes(byte in target_bytes for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run of `values`."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of `texts` and the bounds of each text."""
    codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_bounds(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def translate(codepoints: np.ndarray, map_char: Callable[[str], int]) -> np.ndarray:
    """Apply `map_char` to every character, calling it once per distinct character."""
    lookup_table = np.zeros(int(codepoints.max(initial=0)) + 1, np.uint32)
    lookup_table[codepoints] = 1
    unique_codepoints = np.flatnonzero(lookup_table)
    lookup_table[unique_codepoints] = [
        map_char(chr(codepoint)) for codepoint in unique_codepoints
    ]
    return lookup_table.take(codepoints)


class Words:
    """Tokenized texts: `starts` and `ends` locate words in `data`; `bounds` groups them by text."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.byte_bounds = to_byte_buffer(texts)
        self._inside = ~isin_bytes(self.data, separators)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = self.starts.searchsorted(self.byte_bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        bounds = lengths_to_bounds(self.ends - self.starts)
        return binary_array(self.data.compress(self._inside), bounds).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(mix64(chunks) + remaining_bytes.view(np.uint64))

        hashes = hash_chunks(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunks = (self.ends[long_word_idx] - self.starts[long_word_idx] - 1) // 8
        word_idx = long_word_idx.repeat(extra_chunks)
        offsets = 8 + 8 * positions_in_runs(extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, self.ends[word_idx]),
        )
        return hashes


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every window of `length` elements that fits within one run."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return bounds[:-1].repeat(counts) + positions_in_runs(counts)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes by repeatedly doubling the window size."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step] * HASH_MULTIPLIER + hashes[step:])
        window_size += step
    return hashes
