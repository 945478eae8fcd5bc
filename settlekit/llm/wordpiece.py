"""Count greedy longest-match WordPiece tokens in time linear in the text length.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie with
failure links. The paper stores the pieces emitted on each failure transition ("failure pops").
This implementation stores only their count, so pieces are never materialized.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from settlekit.llm.arrays import row_sums
from settlekit.llm.batches import Columns, map_batches
from settlekit.llm.words import WordBatch

# Word-initial pieces are prefixed with a space. Words never contain one, so initial and
# continuation pieces can share a trie.
WORD_START = " "
ROOT, NO_STATE = 0, -1


def wordpiece_vocabulary(tokens: Iterable[str], continuation: str = "##") -> list[str]:
    """Convert a vocabulary with continuation prefixes to the `WORD_START` convention."""
    return [
        (
            token.removeprefix(continuation)
            if token.startswith(continuation)
            else WORD_START + token
        )
        for token in tokens
    ]


def sentencepiece_vocabulary(model_file: str) -> list[str]:
    """Load a SentencePiece vocabulary, replacing its word-start marker with `WORD_START`.

    Control, unknown and byte pieces are excluded.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", WORD_START)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]


@dataclass(frozen=True)
class Automaton:
    """A trie over UTF-8 bytes, with `edges` keyed by `state << 8 | byte`.

    When a state has no edge for the next byte, `popped[state]` is the number of longest-match
    pieces emitted, and `failure[state]` is the state for the remaining suffix.
    """

    edges: dict[int, int]
    failure: list[int]
    popped: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> "Automaton":
        pieces = {piece.encode() for piece in vocabulary}
        prefixes = {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        states = {b"": ROOT}
        automaton = cls({}, [NO_STATE], [0])
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            parent, byte = states[prefix[:-1]], prefix[-1]
            failure, popped = (
                (ROOT, 1) if prefix in pieces else automaton._fail(parent, byte)
            )
            automaton.edges[parent << 8 | byte] = states[prefix] = len(states)
            automaton.failure.append(failure)
            automaton.popped.append(popped)
        return automaton

    def _fail(self, state: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` matches; return the next state and the pop count."""
        num_pieces = 0
        while self.failure[state] != NO_STATE:
            num_pieces += self.popped[state]
            state = self.failure[state]
            if next_state := self.edges.get(state << 8 | byte):
                return next_state, num_pieces
        return NO_STATE, 0

    def count(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or 0 if greedy matching cannot tokenize it."""
        get_edge = self.edges.get
        state = ROOT
        num_pieces = 0
        for byte in WORD_START.encode() + word:
            next_state = get_edge(state << 8 | byte)
            if next_state is None:
                next_state, popped = self._fail(state, byte)
                if next_state == NO_STATE:
                    return 0
                num_pieces += popped
            state = next_state
        while state > ROOT:
            num_pieces += self.popped[state]
            state = self.failure[state]
        return num_pieces if state == ROOT else 0


def count_word_pieces(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown_words` per row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or empty text has zero counts. Duplicate rows and null IDs
    are preserved, extra columns are ignored, and empty input produces an empty DataFrame.
    """
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(
        Automaton.of(vocabulary)
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"])
        encoded = words.flat.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        piece_counts = np.fromiter(
            map(broadcast_automaton.value.count, distinct_words), np.int64
        )
        piece_counts = piece_counts[encoded.indices.to_numpy()]
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_tokens": row_sums(np.maximum(piece_counts, 1), words.bounds),
            "n_unknown_words": row_sums(piece_counts == 0, words.bounds),
        }

    schema = "doc_id long, n_words long, n_tokens long, n_unknown_words long"
    return map_batches(documents.select("doc_id", "text"), count_batch, schema)
