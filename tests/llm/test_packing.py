import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from settlekit.llm import packing
from settlekit.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from settlekit.llm.packing_plan import (
    add_by_best_fit,
    find_best_configurations,
    plan_sequences,
)
from settlekit.llm.tokenizing import Tokenization, tokenizer_path
from settlekit.operators.frames import create_small_df
from settlekit.storage.scratch import materialize
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)


def test_knapsack_finds_best_configuration_for_each_length():
    prices = np.zeros(11)
    prices[[3, 4, 6, 9]] = 0.3, 0.45, 0.6, 0.2
    assert find_best_configurations(prices, prices > 0) == {(4, 3, 3), (6, 4), (9,)}


@settings(deadline=None, max_examples=25, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=20)
)
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    plan = plan_sequences(np.array([0, *counts]))
    slot_counts = Counter()
    for configuration, num_sequences in plan.items():
        assert num_sequences > 0 and 0 < sum(configuration) <= len(counts)
        slot_counts.update(
            {length: n * num_sequences for length, n in Counter(configuration).items()}
        )
    assert [slot_counts[length + 1] for length in range(len(counts))] == counts


def test_linear_program_solves_best_fit_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6_000, 6_000, 6_000, 12_000
    assert add_by_best_fit(Counter(), demand).total() == 11_000
    assert 9_000 <= plan_sequences(demand).total() <= 9_005


def test_lognormal_lengths_pack_with_minimal_waste():
    lengths = np.random.default_rng(0).lognormal(5, 1, 200_000).astype(int) % 256 + 1
    num_sequences = plan_sequences(np.bincount(lengths, minlength=257)).total()
    assert num_sequences <= 1.001 * lengths.sum() / 256


def test_sequences_contain_all_token_ids_without_gaps(spark):
    rng = random.Random(0)
    capacity = 128
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    rows = [(n, prose(rng, rng.randint(1, 60))) for n in range(200)] + edge_case_rows()
    rows += [(300 + extra, " a" * (capacity - 1 + extra)) for extra in (0, 1, capacity)]
    corpus_df = add_conflicting_columns(documents(spark, rows))
    pieces_df = split_into_pieces(corpus_df, Tokenization(tokenizer_file, 2), capacity)
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), capacity)
    actual = sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset))

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        spans = itertools.pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        expected += [
            (doc_id, n, start, end - start, ids[start:end].tobytes())
            for n, (start, end) in enumerate(spans)
        ]
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, pieces in itertools.groupby(actual, lambda row: row.sequence_id):
        offsets, lengths, ids = zip(
            *((row.offset, row.length, row.ids) for row in pieces)
        )
        assert [0, *itertools.accumulate(lengths)] == [*offsets, sum(lengths)]
        assert sum(lengths) <= capacity and sequences[sequence_id] == b"".join(ids)
    assert len(sequences) <= math.ceil(sum(row.length for row in actual) / capacity) + 4


@pytest.mark.usefixtures("eager_for_hot_keys")
def test_hot_key_pieces_are_distributed_across_lanes(spark):
    rows = [(None, 0, 4, "extra")] * 2_000
    pieces_df = create_small_df(
        spark, rows, "doc_id long, piece int, length long, _metadata string"
    )
    slots = pack_pieces(pieces_df, 8).select("sequence_id", "offset").collect()
    assert sorted(slots) == list(itertools.product(range(1_000), (0, 4)))

    ranked_df = packing._rank_pieces(
        materialize(pieces_df), np.bincount([4] * len(rows))
    )
    assert (
        max(row["count"] for row in ranked_df.groupBy("lane").count().collect())
        < len(rows) / 8
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert pack_pieces(create_small_df(spark, [], schema), 8).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_small_df(spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], schema), 8
        )
