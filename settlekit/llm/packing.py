"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Only the length histogram is collected to the driver. The resulting packing plan lists the slots
for each length, and Spark assigns the n-th piece of a given length to the n-th of those slots.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from settlekit.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
)
from settlekit.llm.batches import Columns, get_shuffle_partitions
from settlekit.llm.packing_plan import Configuration, plan_sequences
from settlekit.llm.tokenizing import Tokenization
from settlekit.operators.frames import create_small_df
from settlekit.operators.skew import find_hot_keys
from settlekit.storage.scratch import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = """
    length long, first_rank long, last_rank long, first_sequence long, each long, first_offset long
"""


def split_into_pieces(
    documents: DataFrame, tokenization: Tokenization, capacity: int
) -> DataFrame:
    """Split each document into pieces of `capacity` token ids, encoded as little-endian uint32.

    Only the first piece may be shorter. A null or empty text yields one piece containing just the
    end token. Duplicate rows and null ids get their own pieces, and other columns are ignored.
    """

    def split_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> Columns:
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        starts = np.maximum(
            doc_lengths[doc_idx] - (piece_counts[doc_idx] - piece_idx) * capacity, 0
        )
        piece_offsets = np.append(doc_offsets[doc_idx] + starts, len(token_ids))
        return {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx,
            "start": starts,
            "length": np.diff(piece_offsets),
            "ids": to_binary(token_ids.astype("<u4", copy=False), piece_offsets),
        }

    return tokenization.map_ids(documents, split_batch, PIECE_SCHEMA)


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _iter_placements(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield a `PLACEMENT_SCHEMA` row with the rank range for each length in each configuration."""
    next_rank, first_sequence = Counter(), 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in itertools.groupby(configuration):
            pieces_per_sequence = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_sequence * count
            yield length, first_rank, next_rank[
                length
            ] - 1, first_sequence, pieces_per_sequence, offset
            offset += pieces_per_sequence * length
        first_sequence += count


def _piece_hash(stored_pieces: DataFrame) -> Column:
    """Hash `doc_id` and `piece`, salting hot keys with the row's index within its file."""
    is_hot = find_hot_keys(stored_pieces, "doc_id", "piece").is_hot()
    salt = when(is_hot, stored_pieces.metadataColumn("_metadata")["row_index"])
    return xxhash64("doc_id", "piece", salt)


def _rank_pieces(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0, using hash buckets to avoid skew on common lengths.

    There are at most four buckets (`lane`) per shuffle partition plus one per length, which bounds
    the size of the broadcast table of bucket offsets.
    """
    bucket_size = max(
        math.ceil(histogram.sum() / (4 * get_shuffle_partitions(pieces))), 1
    )
    buckets_per_length = lit(np.maximum(-(-histogram // bucket_size), 1))
    bucket = pmod(_piece_hash(pieces), buckets_per_length[col("length").cast("int")])
    bucketed = pieces.select(struct("*").alias("whole"), "length", bucket.alias("lane"))

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .withColumn("before", bucket_offset)
        .drop("count")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy("whole")
    rank = col("before") + row_number().over(bucket_window) - 1
    return bucketed.join(broadcast(offsets), ["length", "lane"]).withColumn(
        "rank", rank
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, given its `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length, including
    duplicate rows, each get their own slot. Other columns pass through, nulls included, but
    `sequence_id` and `offset` are overwritten. Empty input produces empty output. Raises
    `ValueError` if a length is null or outside the range 1 to `capacity`.
    """
    pieces = materialize(pieces)
    histogram = _length_histogram(pieces, capacity)
    # The plan stays small: a few configurations per length, regardless of the number of pieces.
    placements = create_small_df(
        pieces.sparkSession,
        _iter_placements(plan_sequences(histogram)),
        PLACEMENT_SCHEMA,
    )
    output_row = (
        col("whole")
        .withField("sequence_id", expr("first_sequence + (rank - first_rank) div each"))
        .withField("offset", expr("first_offset + (rank - first_rank) % each * length"))
    )
    return (
        _rank_pieces(pieces, histogram)
        .join(broadcast(placements), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .select(output_row.alias("whole"))
        .select("whole.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with the pieces' `doc_ids` and `offsets` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
