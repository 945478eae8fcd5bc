import heapq
import itertools
import random
import string
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.normalizers import Replace

from settlekit.llm import tokenizing
from settlekit.llm.arrays import lengths_to_offsets
from settlekit.llm.huffman import HuffmanCode, limited_code_lengths
from settlekit.llm.token_files import read_token_files, write_token_files
from settlekit.llm.tokenizing import Tokenization, WordwiseTokenizer, tokenizer_path
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    edge_case_texts,
    prose,
    add_conflicting_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_wordwise_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    wordwise = WordwiseTokenizer(tokenizer.to_str())
    rng = random.Random(0)
    parts = [*" \n\t\r\x0b\x1c\x85\xa0 　́aB1.'é—", "  ", "'s", "<|endoftext|>"]
    for _ in range(3):
        texts = [
            *edge_case_texts(),
            *("".join(rng.choices(parts, k=20)) for _ in range(1_000)),
        ]
        ids, offsets = wordwise.encode(pa.array(texts))
        expected = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_punctuation_and_unicode_letters_match_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(0)
    # These random strings are synthetic test data.
    parts = [*string.punctuation, *" \nasTéΣİ1\u0338" * 5, "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5_000)]
    letters = [letter for letter in map(chr, range(0x1200)) if letter.isalpha()]
    texts += [
        f" {letter} {letter}{rng.choice(letters[:1_000])} b{letter}, {letter * 3}."
        for letter in letters
    ]
    ids, offsets = WordwiseTokenizer(tokenizer.to_str()).encode(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_alphabetic_words_skip_per_word_normalization_and_pretokenization(name):
    wordwise = WordwiseTokenizer(Path(tokenizer_path(name)).read_text("utf-8"))
    tokenizer_spy = wordwise._tokenizer = Mock(wraps=wordwise._tokenizer)
    words = ["".join(letters) for letters in itertools.product("abcDéЖ", repeat=3)]
    wordwise.encode(pa.array(["".join(f" {word};" for word in words)]))
    assert [
        call.args[0] for call in tokenizer_spy.encode_batch_fast.call_args_list
    ] == [[";"]]


def test_applies_multi_character_normalizers_and_added_tokens():
    with_normalizer, with_added_token = (
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")) for _ in "ab"
    )
    with_normalizer.normalizer = Replace("ph", "f")
    with_added_token.add_tokens(["lephan"])
    for tokenizer in (with_normalizer, with_added_token):
        ids, _ = WordwiseTokenizer(tokenizer.to_str()).encode(
            pa.array(["an elephant."])
        )
        assert (
            ids.tolist()
            == tokenizer.encode("an elephant.", add_special_tokens=False).ids
        )


def test_rejects_tokenizer_that_does_not_split_on_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordwiseTokenizer(Tokenizer(WordLevel({"?": 0}, unk_token="?")).to_str())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10_000), min_size=2, max_size=20))
def test_code_lengths_match_optimal_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    assert limited_code_lengths(np.array(counts), 20) @ np.array(counts) == cost


def test_code_respects_length_limit_and_remains_complete():
    counts = np.array([1, 1, 2, 4, 8, 16, 0])
    assert limited_code_lengths(counts, 5).tolist() == [5, 5, 4, 3, 2, 1, 0]
    assert limited_code_lengths(counts, 3).tolist() == [3, 3, 3, 3, 2, 2, 0]
    with pytest.raises(ValueError, match="2 bits"):
        limited_code_lengths(counts, 2)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 3]), block_ids=2)
    (encoded, byte_offsets), (checkpoints, _) = code.encode(
        np.array([0, 1, 2, 3]), np.array([0, 4])
    )
    assert encoded[: byte_offsets[-1]].tolist() == [0b10_0_110_11, 0b1_0000000]
    assert checkpoints.tolist() == [0, 3]
    assert code.decode(
        encoded, byte_offsets, checkpoints[1:], np.array([0, 2])
    ).tolist() == [2, 3]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 40), max_size=60), min_size=1), st.integers(1, 9)
)
def test_huffman_coding_round_trips_token_ids(sequences, block_size):
    ids = np.array([token for sequence in sequences for token in sequence], np.int64)
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    code = HuffmanCode(
        limited_code_lengths(np.bincount(ids, minlength=1) ** 4, 12), block_size
    )
    encoded, (checkpoints, _) = code.encode(ids, offsets)
    assert code.decode(*encoded, checkpoints, offsets).tolist() == ids.tolist()


def test_token_files_round_trip_all_documents_in_order(spark, out):
    rng = random.Random(3)
    rows = [
        (n * 7, prose(rng, rng.randint(1, 400))) for n in range(120)
    ] + edge_case_rows()
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    write_token_files(
        add_conflicting_columns(documents(spark, rows)),
        out,
        Tokenization(tokenizer_file, 2),
    )

    results = read_token_files(spark, out).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in results]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert [row.start for row in results] == lengths_to_offsets(
        [len(ids) for _, ids in actual]
    )[:-1].tolist()

    sorted_doc_ids = [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    shards = pa.concat_tables(
        map(pq.read_table, sorted(Path(out).glob("shards/*.parquet")))
    )
    assert (
        [row.doc_id for row in results]
        == shards["doc_id"].to_pylist()
        == sorted_doc_ids
    )
    assert shards["bits"].nbytes < sum(row.n_tokens for row in results)


@pytest.mark.parametrize("common_id", [None, 0])
def test_skewed_doc_id_is_distributed_across_shards(spark, out, common_id):
    boundary_ids = [-(1 << 63), -(1 << 63) + 1, (1 << 63) - 2, (1 << 63) - 1]
    doc_ids = [common_id] * 1_000 + [*range(-500, 500), *boundary_ids]
    corpus_df = documents(spark, [(doc_id, "the same words") for doc_id in doc_ids])
    write_token_files(
        corpus_df, out, Tokenization(tokenizer_path("word_bpe_49k.json"), 2)
    )

    shards = [
        pq.read_table(file) for file in sorted(Path(out).glob("shards/*.parquet"))
    ]
    assert max(map(len, shards)) < len(doc_ids) / 4
    sorted_doc_ids = sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert pa.concat_tables(shards)["doc_id"].to_pylist() == sorted_doc_ids
    results = read_token_files(spark, out).orderBy("start").collect()
    assert [(row.start / row.n_tokens, row.doc_id) for row in results] == list(
        enumerate(sorted_doc_ids)
    )


def test_empty_corpus_round_trips(spark, out):
    tokenization = Tokenization(tokenizer_path("word_bpe_49k.json"), 2)
    write_token_files(documents(spark, []), out, tokenization)
    assert read_token_files(spark, out).count() == 0
