"""Store a tokenized corpus as Huffman-coded files, sorted by ascending `doc_id`.

The output folder contains `shards/` and `header.json`. The shards are Parquet files, ordered by
file name, with one row of encoded bits and checkpoints per document. The header holds the code
lengths and each shard's starting token offset. Parquet is only a container: it lets Spark commit
the files safely and split them on any storage. The header is written last and acts as a success
marker.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from settlekit.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_list_array,
    to_binary,
    to_list_array,
)
from settlekit.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
)
from settlekit.llm.huffman import HuffmanCode, limited_code_lengths
from settlekit.llm.tokenizing import Tokenization
from settlekit.storage import files
from settlekit.storage.scratch import interim_storage

ENCODED_SCHEMA = (
    "shard int, doc_id long, n_tokens long, checkpoints array<long>, bits binary"
)


def _count_token_ids(
    tokenized_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return the corpus frequency of each token ID. Collects one row per ID to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                from_binary(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    counts_df = map_partitions(
        tokenized_df.select("ids"), count_partition, "id int, n long", sized_by="ids"
    )
    return _sum_by_index(counts_df, "id", "n", vocab_size)


def _sum_by_index(
    rows: DataFrame, index_col: str, value_col: str, size: int
) -> np.ndarray:
    aggregated = (
        rows.groupBy(index_col).agg(F.sum(value_col).alias(value_col)).toArrow()
    )
    sums = np.zeros(size, np.int64)
    sums[aggregated[index_col].to_numpy()] = aggregated[value_col].to_numpy()
    return sums


def _shard_sort_key() -> Column:
    """Build a string key that sorts rows by `doc_id` (nulls first), then by a hash of `ids`.

    The key is unique per row, so rows with the same `doc_id` can be split across shards.
    """
    unsigned_id = col("doc_id").bitwiseXOR(-(1 << 63))
    parts = (unsigned_id, xxhash64("ids"), monotonically_increasing_id())
    return concat(*[coalesce(lpad(F.hex(part), 16, "0"), lit("-")) for part in parts])


def _compute_shard_boundaries(tokenized_df: DataFrame, num_shards: int) -> np.ndarray:
    """Return the maximum sort key (`place`) of every shard except the last.

    Collects one row per shard to the driver.
    """
    partitioned_df = tokenized_df.select("place").repartitionByRange(
        num_shards, "place"
    )
    sharded_df = partitioned_df.withColumn("shard", spark_partition_id())
    upper_bounds = (
        sharded_df.groupBy("shard").agg(F.max("place").alias("place")).toArrow()
    )
    return np.sort(upper_bounds["place"].to_numpy())[:-1]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenization: Tokenization,
    max_code_bits: int = 20,
    block_ids: int = 256,
    shard_ids: int = 64_000_000,
) -> None:
    """Tokenize the documents, fit a Huffman code to token frequencies and write a new `folder`.

    Null or empty text is stored as just the end-of-text token. Long text spans multiple blocks
    and is never truncated. Every row is written: null `doc_id`s sort first, and any number of
    rows sharing a `doc_id` are ordered by a hash of their tokens. Extra columns are ignored.
    Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = documents.sparkSession
    vocab_size = tokenization.id_count()
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def downcast_ids(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        return {"doc_id": doc_ids, "ids": to_binary(ids.astype(id_dtype), offsets)}

    with eager_shuffle_cleanup(spark), interim_storage(spark) as materialize:
        token_ids_df = tokenization.map_ids(
            documents, downcast_ids, "doc_id long, ids binary"
        )
        tokenized_df = materialize(token_ids_df.withColumn("place", _shard_sort_key()))
        counts = _count_token_ids(tokenized_df, id_dtype, vocab_size)
        code = HuffmanCode(limited_code_lengths(counts, max_code_bits), block_ids)
        num_shards = max(
            math.ceil(counts.sum() / shard_ids), get_shuffle_partitions(documents)
        )
        boundaries = _compute_shard_boundaries(tokenized_df, num_shards)

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            ids, offsets = from_binary(batch["ids"], id_dtype)
            encoded, checkpoints = code.encode(ids, offsets)
            return {
                "shard": np.searchsorted(
                    boundaries, batch["place"].to_numpy(zero_copy_only=False)
                ),
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "checkpoints": to_list_array(*checkpoints),
                "bits": to_binary(*encoded),
                "place": batch["place"],
            }

        shard_window = Window.partitionBy("shard").orderBy("doc_id", "place")
        running_total = F.sum("n_tokens").over(
            shard_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        (
            map_batches(
                tokenized_df,
                encode_batch,
                f"{ENCODED_SCHEMA}, place string",
                sized_by="ids",
            )
            .repartitionById(len(boundaries) + 1, "shard")
            .withColumn("start_in_shard", running_total - col("n_tokens"))
            .drop("place")
            .write.parquet(f"{folder}/shards", compression="none")
        )

    shard_sizes = _sum_by_index(
        _read_shards(spark, folder), "shard", "n_tokens", len(boundaries) + 1
    )
    header = {
        "block_ids": block_ids,
        "shard_starts": lengths_to_offsets(shard_sizes).tolist(),
        "code_lengths": code.lengths.tolist(),
    }
    files.create_text(spark, f"{folder}/header.json", json.dumps(header))


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{ENCODED_SCHEMA}, start_in_shard long").parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each document.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    header = json.loads(files.read_text(spark, f"{folder}/header.json"))
    code = HuffmanCode(header["code_lengths"], header["block_ids"])
    shard_starts = np.array(header["shard_starts"])

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
        checkpoints, _ = from_list_array(batch["checkpoints"])
        ids = code.decode(*from_binary(batch["bits"]), checkpoints, offsets)
        return {
            "doc_id": batch["doc_id"],
            "start": shard_starts[batch["shard"].to_numpy()]
            + batch["start_in_shard"].to_numpy(),
            "n_tokens": batch["n_tokens"],
            "ids": to_binary(ids.astype("<u4", copy=False), offsets),
        }

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        _read_shards(spark, folder), decode_batch, schema, sized_by="bits"
    )
