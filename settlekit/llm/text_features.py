"""Binary text features: hashed word n-grams, plus word shape n-grams and frequencies."""

import string

import numpy as np
import pyarrow as pa

from settlekit.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from settlekit.llm.words import WordBatch

# Feature index layout: unigrams, bigrams, shape bigrams, shape frequencies, length, repetition.
NGRAM_BITS = 19
NUM_LEXICAL_FEATURES = 2 << NGRAM_BITS
NUM_SHAPES = 2 * 5 * 8
SHARE_BINS = 10
LENGTH_BINS = 24
REPETITION_BINS = 20

_SHARE_OFFSET = NUM_LEXICAL_FEATURES + NUM_SHAPES**2
_LENGTH_OFFSET = _SHARE_OFFSET + NUM_SHAPES * SHARE_BINS
_REPETITION_OFFSET = _LENGTH_OFFSET + LENGTH_BINS
NUM_FEATURES = _REPETITION_OFFSET + REPETITION_BINS
_FEATURE_INDEX_BITS = NUM_FEATURES.bit_length()


def _byte_classes(*classes: str) -> np.ndarray:
    """Build a byte-to-class lookup table, numbering the classes from 1.

    Unlisted bytes, such as lowercase letters and non-ASCII bytes, map to class 0.
    """
    table = np.zeros(256, np.int64)
    for class_id, chars in enumerate(classes, 1):
        table[list(chars.encode())] = class_id
    return table


_FIRST_BYTE_CLASSES = _byte_classes(
    string.ascii_uppercase, string.digits, string.punctuation, "\"'(["
)
_LAST_BYTE_CLASSES = _byte_classes(
    string.ascii_uppercase, string.digits, string.punctuation, "\"')]", ".", ",;:", "!?"
)


def _word_shapes(words: WordBatch) -> np.ndarray:
    """Encode each word's first and last byte classes and whether it repeats the previous word."""
    content, offsets = from_binary(words.flat)
    is_repeat = np.zeros(len(words.flat) + 1, bool)
    is_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_repeat[words.bounds] = False
    first_classes = _FIRST_BYTE_CLASSES[content[offsets[:-1]]]
    last_classes = _LAST_BYTE_CLASSES[content[offsets[1:] - 1]]
    return (first_classes * 8 + last_classes) * 2 + is_repeat[:-1]


def _count_features(
    rows: np.ndarray, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature index) pairs, packed into integers, and their counts."""
    entries = np.sort(rows << _FEATURE_INDEX_BITS | feature_indices)
    run_offsets = find_run_offsets(entries)
    return entries[run_offsets[:-1]], np.diff(run_offsets)


def _thermometer_encode(
    rows: np.ndarray, start_indices: np.ndarray | int, levels: np.ndarray
) -> np.ndarray:
    """Encode each level n as n consecutive active features, beginning at its start index."""
    return concat_ranges(
        (rows << _FEATURE_INDEX_BITS) + start_indices, levels.astype(np.int64)
    )


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices of each full text, with per-text offsets."""
    words = WordBatch(texts)
    rows = np.arange(len(texts))
    word_rows = offsets_to_row_indices(words.bounds)
    word_counts = words.counts
    bigram_starts, bigram_offsets = words.windows(2)
    bigram_rows = word_rows[bigram_starts]
    shapes = _word_shapes(words)

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - NGRAM_BITS)).view(np.int64)

    unigrams, _ = _count_features(word_rows, to_buckets(words.hashes))
    bigrams, _ = _count_features(
        bigram_rows, to_buckets(words.span_hashes(bigram_starts, 2)) + (1 << NGRAM_BITS)
    )
    shape_bigrams = (
        NUM_LEXICAL_FEATURES
        + shapes[bigram_starts] * NUM_SHAPES
        + shapes[bigram_starts + 1]
    )
    shape_entries, shape_counts = _count_features(word_rows, shapes)
    shape_rows, shape_ids = np.divmod(shape_entries, 1 << _FEATURE_INDEX_BITS)
    frequency_levels = SHARE_BINS * shape_counts // word_counts[shape_rows]

    n_bigrams = np.diff(bigram_offsets)
    n_repeated_bigrams = n_bigrams - np.bincount(
        bigrams >> _FEATURE_INDEX_BITS, minlength=len(texts)
    )
    shortness_levels = np.maximum(
        LENGTH_BINS - np.floor(3 * np.log2(word_counts + 1)), 0
    )
    feature_groups = [
        unigrams,
        bigrams,
        _count_features(bigram_rows, shape_bigrams)[0],
        _thermometer_encode(
            shape_rows, _SHARE_OFFSET + shape_ids * SHARE_BINS, frequency_levels
        ),
        _thermometer_encode(rows, _LENGTH_OFFSET, shortness_levels),
        _thermometer_encode(
            rows,
            _REPETITION_OFFSET,
            REPETITION_BINS * n_repeated_bigrams // (n_bigrams + 1),
        ),
    ]
    entries = np.sort(np.concatenate(feature_groups), kind="stable")
    offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << _FEATURE_INDEX_BITS)
    return (entries & ((1 << _FEATURE_INDEX_BITS) - 1)).astype(np.int32), offsets
