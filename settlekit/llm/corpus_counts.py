"""Annotate each document with the corpus-wide frequency of its fingerprints.

Shuffling one row per fingerprint would cost several times the size of the text. Instead, each
batch of documents emits one 8-byte record per distinct fingerprint, packed into one block per
bucket. Each bucket aggregates its records and responds only for repeated fingerprints. Even a
fingerprint that occurs in every document therefore costs only one record per batch, and no group
is larger than a batch or a bucket.

Records store a truncated key, so about one in 2,000 unique fingerprints is falsely reported as
repeated. There are no false negatives, and all occurrences of a fingerprint get the same result.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from settlekit.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    row_sums,
    find_run_offsets,
    to_binary,
)
from settlekit.llm.batches import (
    Columns,
    map_groups,
    map_partitions,
    get_shuffle_partitions,
)

TEXT_BYTES_PER_BUCKET = 12 << 20

# Record layout: 32-bit key, 27-bit position in the batch, 5-bit frequency level.
LOW_32_MASK = np.uint64((1 << 32) - 1)
LEVEL_BITS = 5
LEVEL_MASK = np.uint64((1 << LEVEL_BITS) - 1)

# A batch's manifest passes through a bucket unchanged and is regrouped with the batch's responses.
MESSAGE_SCHEMA = "bucket int, batch long, is_manifest boolean, payload binary"

FingerprintExtractor = Callable[
    [pa.RecordBatch], tuple[Columns, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class CountedBatch:
    """A batch of documents with fingerprint frequencies; `bounds` holds the per-document offsets.

    The level is 0 for a unique fingerprint, and otherwise approximately log2 of its count.
    Keys are populated only where the level is nonzero.
    """

    documents: pa.RecordBatch
    bounds: np.ndarray
    levels: np.ndarray
    keys: np.ndarray


def _frequency_level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.frexp((counts - 1).astype(np.float32))[1].astype(np.uint64), LEVEL_MASK
    )


def _build_messages(
    buckets: np.ndarray, batch_id: int, is_manifest: bool, payloads: pa.Array
) -> Columns:
    return {
        "bucket": buckets,
        "batch": np.full(len(buckets), batch_id),
        "is_manifest": np.full(len(buckets), is_manifest),
        "payload": payloads,
    }


def _serialize_columns(columns: Columns) -> pa.Array:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return pa.array([sink.getvalue().to_pybytes()])


def _emit_count_requests(
    describe: FingerprintExtractor, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    for batch_index, documents in enumerate(batches):
        batch_id = partition_id << 32 | batch_index
        columns, fingerprints, offsets = describe(documents)
        keys = (fingerprints >> 32) * np.uint64(
            buckets
        ) & ~LOW_32_MASK | fingerprints & LOW_32_MASK
        order = np.argsort(keys)
        run_offsets = find_run_offsets(keys[order])
        first_indices = np.minimum.reduceat(order, run_offsets[:-1])
        counts = np.diff(run_offsets)
        keys = keys[first_indices]
        records = (
            keys << 32
            | first_indices.view(np.uint64) << LEVEL_BITS
            | _frequency_level(counts)
        )
        block_offsets = find_run_offsets(keys >> 32)
        yield _build_messages(
            keys[block_offsets[:-1]] >> 32,
            batch_id,
            False,
            to_binary(records, block_offsets),
        )

        distance_to_first = np.empty(len(order), np.int32)
        distance_to_first[order] = order - np.repeat(first_indices, counts)
        manifest = _serialize_columns(
            {**columns, "back_to_first": to_binary(distance_to_first, offsets)}
        )
        yield _build_messages(
            np.array([hash((partition_id, batch_index)) % buckets]),
            batch_id,
            True,
            manifest,
        )


def _build_count_responses(messages: pa.RecordBatch) -> Columns:
    requests = messages.filter(pc.invert(messages["is_manifest"]))
    records, offsets = from_binary(requests["payload"], np.uint64)
    sorted_by_key = np.sort(
        records & ~LOW_32_MASK | np.arange(len(records), dtype=np.uint64)
    )
    order = (sorted_by_key & LOW_32_MASK).view(np.int64)
    run_offsets = find_run_offsets(sorted_by_key >> 32)
    totals = np.diff(
        lengths_to_offsets(1 << (records & LEVEL_MASK).view(np.int64)[order])[
            run_offsets
        ]
    )
    levels = np.empty(len(records), np.uint8)
    levels[order] = np.repeat(_frequency_level(totals), np.diff(run_offsets))

    is_repeated = levels > 0
    response_records = records[is_repeated] & ~LEVEL_MASK | levels[is_repeated]
    payloads = to_binary(
        response_records, lengths_to_offsets(row_sums(is_repeated, offsets))
    )
    responses = requests.drop_columns("payload").append_column(
        messages.field("payload"), payloads.cast(messages["payload"].type)
    )
    output = pa.Table.from_batches(
        [responses, messages.filter(messages["is_manifest"])]
    )
    output = output.filter(pc.greater(pc.binary_length(output["payload"]), 0))
    return dict(zip(output.column_names, output.columns, strict=True))


def _merge_count_responses(messages: pa.RecordBatch) -> CountedBatch:
    (manifest,) = messages.filter(messages["is_manifest"])["payload"]
    documents = pa.ipc.open_stream(manifest.as_buffer()).read_next_batch()
    distance_to_first, offsets = from_binary(documents["back_to_first"], np.int32)

    responses = messages.filter(pc.invert(messages["is_manifest"]))
    records, block_offsets = from_binary(responses["payload"], np.uint64)
    buckets = np.repeat(
        responses["bucket"].to_numpy().astype(np.uint64), np.diff(block_offsets)
    )
    positions = (records & LOW_32_MASK) >> LEVEL_BITS
    levels = np.zeros(offsets[-1], np.uint8)
    keys = np.zeros(offsets[-1], np.int64)
    levels[positions], keys[positions] = (
        records & LEVEL_MASK,
        buckets << 32 | records >> 32,
    )
    first_indices = np.arange(offsets[-1]) - distance_to_first
    return CountedBatch(documents, offsets, levels[first_indices], keys[first_indices])


def with_corpus_counts(
    documents: DataFrame,
    describe: FingerprintExtractor,
    finalize: Callable[[CountedBatch], Columns],
    schema: str,
) -> DataFrame:
    """Count fingerprints across `documents`, which must have `text` and an identifying `key`.

    `describe` maps a batch to its passthrough columns, fingerprints and per-document offsets.
    `finalize` maps the counted batch to output columns matching `schema`.
    """
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(documents)
    num_buckets = num_partitions * (
        text_bytes // (num_partitions * TEXT_BYTES_PER_BUCKET) + 1
    )
    # Responses refer to positions within a batch, so a retried task must produce the same batches.
    sorted_documents = documents.sortWithinPartitions("key")
    requests = map_partitions(
        sorted_documents,
        functools.partial(_emit_count_requests, describe, num_buckets),
        MESSAGE_SCHEMA,
    )
    by_bucket = requests.repartitionById(num_partitions, "bucket")
    responses = map_groups(
        by_bucket, ["bucket"], _build_count_responses, MESSAGE_SCHEMA
    )
    return map_groups(
        responses,
        ["batch"],
        lambda messages: finalize(_merge_count_responses(messages)),
        schema,
    )
