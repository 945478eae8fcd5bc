"""Exact substring deduplication using a compacted word-level De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1.

1. Count all edges to find, in each document, the walks over edges that may be duplicates.
2. Mark a node as a junction unless all walks enter and leave it by the same words. Join the
   junctions to the walks to split them into maximal nonbranching paths, identical in every copy.
3. Read each path from its source position and compare whole paths by a 128-bit digest of their
   words. A path that occurs only once is a false positive from a hash collision and is kept.
"""

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from settlekit.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)
from settlekit.llm.batches import Columns, map_batches, eager_shuffle_cleanup
from settlekit.llm.corpus_counts import CountedBatch, with_corpus_counts
from settlekit.llm.expressions import document_key
from settlekit.llm.words import WordBatch, mix64
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import Materializer, interim_storage, materialize

RESULT = """
    doc_id long, n_words long, n_removed long, text string,
    removed_spans array<struct<start: long, length: long>>
"""


def _find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start within the row, and length of each maximal run of true flags."""
    continues = np.zeros(len(flags) + 1, bool)
    continues[1:-1] = flags[1:] & flags[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(flags & ~continues[:-1])
    ends = np.flatnonzero(flags & ~continues[1:])
    rows = np.searchsorted(offsets, starts, "right") - 1
    return rows, starts - offsets[rows], ends - starts + 1


def _locate_spans(
    spans: pa.ListArray, words: WordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, first word index within the batch, and length in edges."""
    rows = offsets_to_row_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    flat = spans.flatten()
    return (
        rows,
        words.bounds[rows] + flat.field("start").to_numpy(),
        flat.field("edges").to_numpy(),
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    span_struct = struct(*spans.drop("key").columns)
    return spans.groupBy("key").agg(collect_list(span_struct).alias("stretches"))


def _suspect_stretches(texts: DataFrame, k: int) -> DataFrame:
    """Find the maximal spans of `edges` that may be duplicates according to the corpus counts."""

    def hash_edges(batch: pa.RecordBatch) -> tuple[Columns, np.ndarray, np.ndarray]:
        words = WordBatch(batch["text"])
        starts, offsets = words.windows(k)
        return {"key": batch["key"]}, words.span_hashes(starts, k), offsets

    def find_candidate_spans(counted: CountedBatch) -> Columns:
        rows, starts, lengths = _find_true_runs(counted.levels > 0, counted.bounds)
        return {
            "key": counted.documents["key"].take(rows),
            "start": starts,
            "edges": lengths,
        }

    schema = "key string, start long, edges long"
    return with_corpus_counts(
        texts, hash_edges, find_candidate_spans, schema
    ).distinct()


def _build_distinct_walks(texts: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidate spans by `text`, with the number of `copies` and one source location."""

    def extract_span_texts(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"])
        rows, first_words, n_edges = _locate_spans(batch["stretches"], words)
        lengths = n_edges + k - 1
        return {
            "key": batch["key"].take(rows),
            "start": first_words - words.bounds[rows],
            "text": words.joined(
                concat_ranges(first_words, lengths), lengths_to_offsets(lengths)
            ),
        }

    candidate_texts = lookup(
        texts, _group_spans_by_document(candidates), "key", "inner"
    )
    return (
        map_batches(
            candidate_texts, extract_span_texts, "key string, start long, text string"
        )
        .groupBy("text")
        .agg(count("*").alias("copies"), F.min(struct("key", "start")).alias("source"))
        .withColumn("walk", monotonically_increasing_id())
    )


def _emit_node_visits(k: int, walks: pa.RecordBatch) -> Columns:
    """Emit one row per visit of a walk to a `node`. `turn` hashes the previous and next words."""
    words = WordBatch(walks["text"])
    starts, offsets = words.windows(k - 1)
    padded = np.append(words.hashes, np.uint64(0))
    prev_hashes = padded[starts - 1]
    next_hashes = padded[starts + k - 1]
    prev_hashes[offsets[:-1]] = next_hashes[offsets[1:] - 1] = 0
    return {
        "node": words.span_hashes(starts, k - 1).view(np.int64),
        "turn": (mix64(prev_hashes) + next_hashes).view(np.int64),
        "walk": walks["walk"].take(offsets_to_row_indices(offsets)),
        "step": concat_ranges(0, np.diff(offsets)),
    }


def _split_walks_into_paths(k: int, walks: pa.RecordBatch) -> Columns:
    """Split walks at their `junctions` and compute a digest of each resulting path's words."""
    words = WordBatch(walks["text"])
    steps, step_offsets = from_list_array(walks["junctions"])
    junctions = words.bounds[offsets_to_row_indices(step_offsets)] + steps
    splits = np.unique(
        np.concatenate([words.bounds[:-1], junctions, words.bounds[1:] - k + 1])
    )
    split_rows = np.searchsorted(words.bounds, splits, "right") - 1
    path_starts = np.flatnonzero(split_rows[:-1] == split_rows[1:])
    rows = split_rows[path_starts]
    first_words = splits[path_starts]
    last_words = splits[path_starts + 1] + k - 2

    # Byte offsets rely on a walk's words being separated by exactly one space.
    content = memoryview(from_binary(walks["text"])[0])
    byte_offsets = from_binary(words.flat)[1]
    starts = byte_offsets[first_words] + first_words - rows
    ends = byte_offsets[last_words + 1] + last_words - rows
    byte_ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    return {
        "digest": [
            xxhash.xxh3_128_digest(content[start:end]) for start, end in byte_ranges
        ],
        "copies": walks["copies"].take(rows),
        "walk": walks["walk"].take(rows),
        "step": first_words - words.bounds[rows],
        "edges": last_words - first_words - k + 2,
    }


def _compacted_paths(walks: DataFrame, k: int, store: Materializer) -> DataFrame:
    """Return every occurrence of a maximal nonbranching path in the distinct walks."""
    nodes = map_batches(
        walks.select("walk", "text"),
        functools.partial(_emit_node_visits, k),
        "node long, turn long, walk long, step int",
    )
    is_junction = (F.min("turn") != F.max("turn")).alias("branches")
    junctions = store(
        nodes.groupBy("node").agg(is_junction).filter("branches").select("node")
    )
    splits = (
        nodes.join(junctions, "node", "left_semi")
        .groupBy("walk")
        .agg(collect_list("step").alias("junctions"))
    )
    return map_batches(
        walks.drop("source").join(store(splits), "walk", "left"),
        functools.partial(_split_walks_into_paths, k),
        "digest binary, copies long, walk long, step long, edges long",
    )


def _find_false_positive_spans(walks: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the paths that occur only once, as spans in their source document."""
    location_aggs = [F.min(name).alias(name) for name in ("walk", "step", "edges")]
    unique_paths = (
        paths.groupBy("digest")
        .agg(F.sum("copies").alias("total"), *location_aggs)
        .filter("total = 1")
    )
    return unique_paths.join(walks.select("walk", "source.*"), "walk").select(
        "key", (col("start") + col("step")).alias("start"), "edges"
    )


def _remove_duplicate_spans(k: int, batch: pa.RecordBatch) -> Columns:
    """Remove the words of edges with a positive net `vote` (+1 candidate, -1 false positive)."""
    words = WordBatch(batch["text"])
    _, first_words, n_edges = _locate_spans(batch["stretches"], words)
    votes = batch["stretches"].flatten().field("vote").to_numpy()
    deltas = np.zeros(len(words.flat) + 1, np.int32)
    np.add.at(deltas, first_words, votes)
    np.subtract.at(deltas, first_words + n_edges, votes)
    prefix_sums = np.cumsum(np.cumsum(deltas[:-1]))
    is_removed = (
        prefix_sums
        > np.concatenate([np.zeros(k, np.int64), prefix_sums])[: len(prefix_sums)]
    )

    n_removed = row_sums(is_removed, words.bounds)
    rows, starts, lengths = _find_true_runs(is_removed, words.bounds)
    spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "text": words.joined(
            np.flatnonzero(~is_removed), lengths_to_offsets(words.counts - n_removed)
        ),
        "removed_spans": to_list_array(
            spans, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        ),
    }


def remove_repeated_passages(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word in a window that occurs more than once, within or across documents.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, `text` (the remaining words
    joined by single spaces) and `removed_spans` (measured in words). All occurrences are removed,
    including the first, so no tie-breaking is needed and duplicate rows lose every window.
    Texts shorter than a window keep all their words, null texts become empty, and long texts are
    searched in full. Null and duplicate ids get no special handling, other columns are ignored,
    and empty input produces empty output.
    """
    if window_words < 2:
        raise ValueError("a window needs two words at least")
    spark, k = documents.sparkSession, window_words
    texts = documents.select(document_key().alias("key"), "doc_id", "text")
    with eager_shuffle_cleanup(spark), interim_storage(spark) as store:
        candidates = store(_suspect_stretches(texts, k))
        walks = store(_build_distinct_walks(texts, candidates, k))
        false_positives = _find_false_positive_spans(
            walks, _compacted_paths(walks, k, store)
        )
        votes = candidates.withColumn("vote", lit(1)).union(
            false_positives.withColumn("vote", lit(-1))
        )
        document_spans = materialize(_group_spans_by_document(votes))
    return map_batches(
        texts.join(document_spans, "key", "left"),
        functools.partial(_remove_duplicate_spans, k),
        RESULT,
    )
