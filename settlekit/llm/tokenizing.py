"""Tokenize text with the `tokenizers` library, caching the token IDs of each distinct word."""

import functools
import itertools
import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from settlekit.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_list_array,
    to_binary,
    to_list_array,
)
from settlekit.llm.batches import Columns, map_partitions

REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 2_000

# Latin, Greek and Cyrillic letters. No two of these compose under Unicode normalization.
LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# Normalizers and pre-tokenizers that map letters independently and never split a run of letters.
LETTERWISE_STEPS = {"Sequence", "NFC", "Lowercase", "ByteLevel"}
LETTERWISE_PATTERNS = {
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}

# UTF-8 lead bytes of all non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

PROBE = "It's  one of the\n\nthings, in 2024 \t New York.\r\n  Été  ok "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _character_before(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the code point before each UTF-8 byte position, or 0 if it is over two bytes long."""
    lead, last = (
        data[np.maximum(positions - lag, 0)].astype(np.int32) for lag in (2, 1)
    )
    is_two_byte = (lead >= 0xC2) & (lead < 0xE0) & (last >> 6 == 2)
    return np.select(
        [last < 0x80, is_two_byte], [last, (lead & 0x1F) << 6 | last & 0x3F]
    )


def _pretokenize(
    texts: pa.Array,
    unsafe_lead_bytes: set[int],
    is_letter: np.ndarray,
    is_punct: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens and return them with per-text offsets.

    Splits before the last whitespace character preceding each word, unless the word starts with
    one of `unsafe_lead_bytes`. Also splits between a letter and punctuation, so that trailing
    punctuation does not cause cache misses. `is_letter` and `is_punct` are indexed by code point.
    """
    data, offsets = from_binary(texts)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[: len(current_bytes)] = (
        (current_bytes == 0x20) | (current_bytes - np.uint8(0x09) < 5)
    ) & (next_bytes > 0x20)
    for lead_byte in unsafe_lead_bytes:
        is_split[: len(current_bytes)] &= next_bytes != lead_byte
    is_split[offsets - 1] = False
    is_split[offsets] = True
    punct_positions = np.flatnonzero(is_punct[next_bytes]) + 1
    is_split[punct_positions[is_letter[_character_before(data, punct_positions)]]] = (
        True
    )
    split_offsets = np.flatnonzero(is_split)
    return to_binary(data, split_offsets), np.searchsorted(split_offsets, offsets)


def _is_character_level(step: dict | None) -> bool:
    """Check whether a normalizer or pre-tokenizer JSON config has only character-level steps."""
    if step is None:
        return True
    pattern = step.get("pattern", {}).get("Regex")
    nested_steps = [*step.get("normalizers", ()), *step.get("pretokenizers", ())]
    is_supported = step["type"] in LETTERWISE_STEPS or pattern in LETTERWISE_PATTERNS
    return is_supported and all(map(_is_character_level, nested_steps))


def _batch_words(words: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(words), WORDS_PER_CALL):
        yield words.slice(start, WORDS_PER_CALL)


class WordwiseTokenizer:
    """Tokenizer that encodes text word by word, backed by an LRU cache.

    The token IDs match those from encoding the full text, provided that no token crosses the
    whitespace boundary before a word. A tokenizer that fails this on a probe text is rejected.

    Normalizing and pre-tokenizing a word costs several times as much as running the model. When
    those steps are character-level, their output is precomputed for each letter, and plain words
    (a space followed by letters) take a fast path directly to the model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._unsafe_leads = {
            *WIDE_SPACE_LEADS,
            *(token.content.encode()[0] for token in added_tokens),
        }
        self._is_mark = np.zeros(256, bool)
        self._spelling = {}
        if self._knows_steps(json.loads(definition)):
            punctuation = set(string.punctuation).difference(
                *(token.content for token in added_tokens)
            )
            self._is_mark[
                [ord(char) for char in punctuation if self._stands_apart(char)]
            ] = True
            self._spelling = self._learn_spelling()
        self._is_letter = np.isin(
            np.arange(0x800), list(self._spelling.keys() - {ord(" ")})
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._ages = np.zeros(0, np.int32)
        if self.encode(pa.array([PROBE]))[0].tolist() != self._whole(PROBE):
            raise ValueError("the tokenizer must split texts at white space")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the per-text offsets."""
        words, word_offsets = _pretokenize(
            texts, self._unsafe_leads, self._is_letter, self._is_mark
        )
        encoded = words.dictionary_encode()
        ids, offsets = from_list_array(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return ids, offsets[word_offsets]

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _parts(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the strings passed to the model."""
        normalizer = self._tokenizer.normalizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return [
            pretoken
            for pretoken, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _knows_steps(self, definition: dict) -> bool:
        """Check that all steps are character-level and no added token can match in a plain word."""
        steps = definition.get("normalizer"), definition.get("pre_tokenizer")
        may_match_in_word = any(
            token.normalized
            or token.single_word
            or token.content[0] not in string.punctuation
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            steps[1] is not None
            and all(map(_is_character_level, steps))
            and not may_match_in_word
        )

    def _stands_apart(self, punct: str) -> bool:
        """Check that the tokenizer splits between a letter and `punct` and inserts nothing."""
        suffixes = [punct + tail for tail in ("", "s", "cd", "1", " a", punct)]
        word_pretokens = self._parts(" ab")
        return all(
            self._parts(f" ab{suffix}") == word_pretokens + self._parts(suffix)
            for suffix in suffixes
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table from raw characters to their model input form.

        Covers the leading space and every letter that does not cause a word to be split.
        """
        space_prefix = "".join(self._parts(" a")).removesuffix("a")
        char_map = {}
        for letter in LETTERS:
            mapped = "".join(self._parts(f" {letter}")).removeprefix(space_prefix)
            if mapped and self._parts(f" {letter}a{letter}") == [
                f"{space_prefix}{mapped}a{mapped}"
            ]:
                char_map[ord(letter)] = mapped
        return char_map and char_map | {ord(" "): space_prefix}

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            most_recent = np.argsort(self._ages, kind="stable")[
                : REMEMBERED_WORDS * 3 // 4
            ]
            self._words, self._ids = self._words.take(most_recent), self._ids.take(
                most_recent
            )
            self._ages = self._ages[most_recent]

        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._is_plain(words.take(misses))
        fast_path_indices = misses[is_plain]
        slow_path_indices = misses[~is_plain]
        misses = np.concatenate([fast_path_indices, slow_path_indices])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        encoded_batches = [
            *map(self._ask_model, _batch_words(words.take(fast_path_indices))),
            *map(self._ask_library, _batch_words(words.take(slow_path_indices))),
        ]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        self._ages = np.pad(self._ages + 1, (0, len(misses)))
        self._ages[hits] = 0
        return self._ids.take(cache_indices)

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        if not self._spelling:
            return np.zeros(len(words), bool)
        letters = "".join(map(chr, np.flatnonzero(self._is_letter)))
        matches = pc.match_substring_regex(
            words.view(pa.large_string()), f"^ [{letters}]+$"
        )
        return matches.to_numpy(zero_copy_only=False)

    def _ask_model(self, words: pa.Array) -> pa.ListArray:
        lines = from_binary(words)[0].tobytes().replace(b" ", b"\n ").decode()
        pretokens = lines.translate(self._spelling).split("\n")[1:]
        token_lists = list(map(self._tokenizer.model.tokenize, pretokens))
        ids = np.array(
            [token.id for tokens in token_lists for token in tokens], np.uint32
        )
        return to_list_array(
            ids, lengths_to_offsets(np.fromiter(map(len, token_lists), np.int64))
        )

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32)
        return to_list_array(
            ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )


@functools.lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> WordwiseTokenizer:
    """Return this Python worker's tokenizer, cached across tasks.

    Tokenizer parallelism is off by default because Spark already uses all cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordwiseTokenizer(definition)


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer config: a `tokenizers` JSON file and the end-of-text token ID.

    The tokenizer's own special tokens are not added when encoding.
    """

    tokenizer_file: str
    end_id: int

    def id_count(self) -> int:
        """Return the maximum token ID plus one."""
        return (
            max(
                self.end_id,
                *Tokenizer.from_file(self.tokenizer_file).get_vocab().values(),
            )
            + 1
        )

    def map_ids(
        self,
        documents: DataFrame,
        transform: Callable[[pa.Array, np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Tokenize each batch and apply `transform(doc_ids, ids, offsets)`.

        Null text is treated as empty.
        """
        tokenizer_json = Path(self.tokenizer_file).read_text(encoding="utf-8")
        definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                ids, offsets = _get_worker_tokenizer(definition.value).encode(
                    batch["text"]
                )
                ids_with_eos = np.insert(ids, offsets[1:], self.end_id)
                yield transform(
                    batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
                )

        return map_partitions(
            documents.select("doc_id", "text"), encode_partition, schema
        )
