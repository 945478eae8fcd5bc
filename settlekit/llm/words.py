"""Split text batches into words and compute 64-bit n-gram fingerprints, using flat arrays."""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from settlekit.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_list_array,
)

# The golden ratio constant and SplitMix64 multipliers. All are odd, so invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def _fingerprints(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word.

    Words of up to 16 bytes use two vectorized 64-bit reads; longer words are hashed individually.
    """
    data, offsets = from_binary(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * np.uint64(HASH_BASE)
    long_indices = np.flatnonzero(lengths > 8)
    second_chunks = (
        uint64_view[starts[long_indices] + 8]
        & _LOW_BYTE_MASKS[np.minimum(lengths[long_indices] - 8, 8)]
    )
    hashes[long_indices] = mix64(hashes[long_indices] ^ second_chunks)
    fallback_indices = long_indices[lengths[long_indices] > 16]
    fallback_words = words.take(fallback_indices).cast(pa.large_binary()).to_pylist()
    hashes[fallback_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, fallback_words), np.uint64
    )
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class WordBatch:
    """A batch of texts split into words on ASCII whitespace. Null text yields no words.

    `flat` holds the flattened words, and `bounds` holds the per-text offsets into it.
    """

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.flat = word_lists.flatten()
        self.bounds = lengths_to_offsets(
            word_lists.value_lengths().fill_null(0).to_numpy()
        )
        self.counts = np.diff(self.bounds)

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        return _fingerprints(self.flat)

    def windows(self, width: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices and per-text offsets of each text's `width`-word sliding windows."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def span_hashes(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Compute rolling hashes of word spans. Prefix sums make the cost independent of width."""
        num_words = len(self.flat)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self.hashes * _powers(HASH_BASE, num_words), out=prefix_sums[1:])
        span_sums = prefix_sums[starts + width] - prefix_sums[starts]
        span_sums *= _powers(pow(HASH_BASE, -1, 1 << 64), num_words)[starts]
        return mix64(span_sums)

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at `indices` with single spaces, grouped into texts by `offsets`."""
        words = self.flat.take(indices)
        return pc.binary_join(to_list_array(words, offsets), pa.scalar(" ", words.type))
