"""Length-limited canonical Huffman coding, vectorized over batches of ids."""

import functools

import numpy as np

from settlekit.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)

# A code plus its bit offset within a byte must fit in the decoder's 32-bit read window.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge; unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency]

    packages, levels = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_frequency[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given code lengths, ordered by length and then by id.

    Each encoded text is byte-aligned. Its checkpoints are the bit offsets of every `block_ids`-th
    id, and decoding can start at any checkpoint.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_ids = block_ids
        used_ids = np.flatnonzero(self.lengths)
        self._in_order = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        self._width = int(self.lengths.max(initial=1))
        self._spans = 1 << (self._width - self.lengths[self._in_order].astype(np.int64))

    @functools.cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._spans)[:-1]
        return codes << np.uint64(64 - self._width)

    @functools.cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each `_width`-bit pattern to the id whose code is its prefix."""
        return np.repeat(self._in_order.astype(np.uint32), self._spans)

    def _blocks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each block's first id and the per-text block offsets."""
        block_counts = -(-np.diff(offsets) // self.block_ids)
        block_starts = (
            np.repeat(offsets[:-1], block_counts)
            + concat_ranges(0, block_counts) * self.block_ids
        )
        return block_starts, lengths_to_offsets(block_counts)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
        """Return the encoded bytes and the checkpoints, each paired with its per-text offsets."""
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        text_bit_offsets = bit_offsets[offsets]
        block_starts, block_offsets = self._blocks(offsets)
        checkpoints = (
            bit_offsets[block_starts]
            - text_bit_offsets[offsets_to_row_indices(block_offsets)]
        )

        byte_offsets = lengths_to_offsets((np.diff(text_bit_offsets) + 7) >> 3)
        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - text_bit_offsets[:-1], np.diff(offsets)
        )
        word_indices = bit_offsets >> 5
        run_starts = find_run_offsets(word_indices)[:-1]
        shifted = self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        merged = np.bitwise_or.reduceat(shifted, run_starts)
        packed_words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        packed_words[word_indices[run_starts]] = merged >> 32
        packed_words[word_indices[run_starts] + 1] |= merged.astype(np.uint32)
        return (packed_words.astype(">u4").view(np.uint8), byte_offsets), (
            checkpoints,
            block_offsets,
        )

    def decode(
        self,
        encoded: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Decode the ids of the texts delimited by `offsets`, vectorized across all blocks."""
        block_starts, block_offsets = self._blocks(offsets)
        block_sizes = np.diff(block_starts, append=offsets[-1])
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_offsets = (
            checkpoints + 8 * byte_offsets[offsets_to_row_indices(block_offsets)]
        )[longest_first]
        block_starts = block_starts[longest_first]
        active_counts = np.searchsorted(
            -block_sizes[longest_first], -np.arange(block_sizes.max(initial=0))
        )

        padded = np.concatenate([encoded, np.zeros(4, np.uint8)])
        read_windows = np.ndarray(len(encoded) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        ids = np.empty(offsets[-1], np.uint32)
        for step, num_active in enumerate(active_counts):
            bit_offsets = bit_offsets[:num_active]
            lookahead = read_windows[bit_offsets >> 3] << (bit_offsets & 7).astype(
                np.uint32
            )
            decoded_ids = self._table[lookahead >> (32 - self._width)]
            ids[block_starts[:num_active] + step] = decoded_ids
            bit_offsets += self.lengths[decoded_ids]
        return ids
