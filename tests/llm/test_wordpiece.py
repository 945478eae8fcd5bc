import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from settlekit.llm.tokenizing import tokenizer_path
from settlekit.llm.wordpiece import (
    Automaton,
    count_word_pieces,
    sentencepiece_vocabulary,
    wordpiece_vocabulary,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    add_conflicting_columns,
    words,
)


def count_greedy_pieces(word: str, pieces: set[str], max_piece_length: int) -> int:
    remaining, count = " " + word, 0
    while remaining:
        size = next(
            (
                size
                for size in range(max_piece_length, 0, -1)
                if remaining[:size] in pieces
            ),
            0,
        )
        if not size:
            return 0
        remaining, count = remaining[size:], count + 1
    return count


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=4))
    ),
    st.text("abé", min_size=1, max_size=14),
)
def test_counts_match_reference_wordpiece_model(prefixed_pieces, word):
    tokens = ["".join(piece) for piece in prefixed_pieces]
    model = WordPiece(
        {token: n for n, token in enumerate(["[UNK]", *tokens])}, unk_token="[UNK]"
    )
    expected = sum(token.id != 0 for token in model.tokenize(word))
    assert Automaton.of(wordpiece_vocabulary(tokens)).count(word.encode()) == expected


def test_failure_transition_emits_multiple_pieces():
    automaton = Automaton.of(
        wordpiece_vocabulary(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    )
    assert [automaton.count(word) for word in (b"abcdz", b"abcdx", b"abcd")] == [
        4,
        1,
        0,
    ]


def test_document_token_counts_match_greedy_reference(spark):
    vocabulary = sentencepiece_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    pieces = set(vocabulary)
    max_piece_length = max(map(len, vocabulary))
    rows = [(0, prose(random.Random(0), 200)), *edge_case_rows()]
    expected = []
    for doc_id, text in rows:
        counts = [
            count_greedy_pieces(word, pieces, max_piece_length) for word in words(text)
        ]
        expected.append(
            (doc_id, len(counts), sum(max(n, 1) for n in counts), counts.count(0))
        )

    result_df = count_word_pieces(
        add_conflicting_columns(documents(spark, rows)), vocabulary
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
    assert count_word_pieces(documents(spark, []), ["a"]).count() == 0
