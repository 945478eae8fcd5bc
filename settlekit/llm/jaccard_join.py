"""An exact Jaccard self-join on word shingles, returned as connected components.

Implements the grouped prefix join of Bouros et al., "Spatio-Textual Similarity Joins" (2012).
Shingles are ordered by ascending corpus frequency, and documents with the same size and prefix are
grouped. Pairs of groups are filtered before their members are compared.

Document pairs are never materialized as rows. Members are partitioned into tiles of bounded size,
with near duplicates co-located. A group is replicated to another tile only if it passes the
filters against that tile, and each task joins one tile with a bounded subset of the members
replicated to it.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from settlekit.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
    to_list_array,
)
from settlekit.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    eager_shuffle_cleanup,
)
from settlekit.llm.corpus_counts import CountedBatch, with_corpus_counts
from settlekit.llm.expressions import document_key
from settlekit.llm.shingle_sets import SimilarityConfig, link_members
from settlekit.operators.components import connected_components, link_to_group_min
from settlekit.operators.frames import first_per_key, union_all
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import Materializer, interim_storage, materialize

# Target tile size in shingles. Each member counts as its shingles plus a fixed overhead.
TILE_SHINGLES = 600_000
MEMBER_OVERHEAD = 250

# Shingles are ordered globally by frequency level (high bits), then by key (low bits).
KEY_BITS = 58

PROFILES = """
    key string, doc_id long, digest binary, size long, n_unique long, prefix array<long>,
    anchors array<long>
"""


def _extract_shingles(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tuple[Columns, np.ndarray, np.ndarray]:
    shingles, offsets = similarity.sets(batch["text"])
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in itertools.pairwise(offsets)
    ]
    return (
        {"key": batch["key"], "doc_id": batch["doc_id"], "digest": digests},
        shingles,
        offsets,
    )


def _smallest_per_row(
    values: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Return the `counts[row]` smallest values of each row in ascending order."""
    values = values.copy()
    for row in np.flatnonzero(counts):
        values[offsets[row] : offsets[row + 1]].sort()
    return to_list_array(
        values[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def _build_prefix_profile(
    similarity: SimilarityConfig, counted: CountedBatch
) -> Columns:
    """Compute each document's prefix and anchors.

    Unique shingles sort first and cannot match, so only their count is stored. The anchors are two
    min-hashes of the remaining shingles, which near duplicates are likely to share.
    """
    sizes = np.diff(counted.bounds)
    is_shared = counted.levels > 0
    n_shared = row_sums(is_shared, counted.bounds)
    prefix_lengths = np.clip(
        similarity.prefix_length(sizes) - (sizes - n_shared), 0, n_shared
    )
    keys = counted.keys[is_shared]
    offsets = lengths_to_offsets(n_shared)
    ranks = counted.levels[is_shared].astype(np.int64) << KEY_BITS | keys
    return {
        **{name: counted.documents[name] for name in ("key", "doc_id", "digest")},
        "size": sizes,
        "n_unique": sizes - n_shared,
        "prefix": _smallest_per_row(ranks, offsets, prefix_lengths),
        "anchors": _smallest_per_row(
            keys, offsets, np.minimum(n_shared, 2) * (prefix_lengths > 0)
        ),
    }


def _members(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one candidate document per distinct shingle set, with its `shingles`."""

    def with_shingles(batch: pa.RecordBatch) -> Columns:
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        return {**columns, "shingles": to_binary(*similarity.sets(batch["text"]))}

    deduplicated = first_per_key(candidates, ["digest"], ["doc_id", "key"])
    representatives = texts.drop("doc_id").join(deduplicated, "key")
    return map_batches(
        representatives, with_shingles, f"{PROFILES}, shingles binary"
    ).withColumns(
        {"member": monotonically_increasing_id(), "group": xxhash64("size", "prefix")}
    )


def _split_by_weight(members: DataFrame, key: str) -> DataFrame:
    """Hash-partition each `key`'s members into tile-sized `parts` based on their total `weight`."""
    weights = members.groupBy(key).agg(
        F.sum(col("size") + MEMBER_OVERHEAD).alias("weight")
    )
    num_parts = ceil(col("weight") / TILE_SHINGLES)
    return lookup(members, weights, key, "inner").withColumns(
        {"parts": num_parts, "part": pmod(xxhash64("member", key), num_parts)}
    )


def _find_component_edges(
    assignments: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the components of similar members assigned to the same `task`."""
    shingle_sets = members.select(
        "member", "group", "size", "n_unique", "prefix", "shingles"
    )
    task_members = assignments.select("task", "member", "component").join(
        shingle_sets, "member"
    )
    find_edges = functools.partial(link_members, similarity)
    return map_groups(task_members, ["task"], find_edges, "node long, root long")


def _assign_oversized_families(members: DataFrame) -> DataFrame:
    """Assign tasks that pre-connect families (near-duplicate clusters) too large for one tile.

    This avoids comparing every pair of a family's tiles. Each member is assigned once per
    oversized anchor, and is grouped with different members each time.
    """
    member_anchors = members.select(
        "member", "doc_id", "size", explode("anchors").alias("anchor")
    )
    oversized = _split_by_weight(member_anchors, "anchor").filter(col("parts") > 1)
    return oversized.withColumns(
        {"task": xxhash64("anchor", "part"), "component": col("doc_id")}
    )


def _place(members: DataFrame, families: DataFrame) -> DataFrame:
    """Assign each member to a `tile` by its family, if known, or otherwise by its first anchor.

    Tiles of the same family share a `rank`. All others have distinct ranks, with larger weights
    ranking higher.
    """
    doc_families = families.union(families.select("root", "root").distinct()).toDF(
        "doc_id", "family"
    )
    in_family = col("family").isNotNull()
    partition_key = when(in_family, xxhash64("family")).otherwise(col("anchors")[0])
    partitioned = _split_by_weight(
        members.join(doc_families, "doc_id", "left").withColumn("home", partition_key),
        "home",
    )

    tile = xxhash64("home", "part")
    tiebreaker = shiftrightunsigned(when(in_family, col("home")).otherwise(tile), 7)
    return partitioned.select(
        *("member", "size", "n_unique", "prefix"),
        coalesce("family", "doc_id").alias("component"),
        tile.alias("tile"),
        xxhash64(tile, "group").alias("tile_group"),
        (shiftleft(floor(log2("weight")), 57) + tiebreaker).alias("rank"),
        (in_family | (col("weight") == col("size") + MEMBER_OVERHEAD)).alias(
            "is_settled"
        ),
    )


def _find_candidate_tiles(
    tiled_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each group, find the higher-ranked `host` tiles that may contain a match."""
    groups = tiled_members.select(
        "tile_group", "tile", "rank", "size", "n_unique", "prefix"
    ).distinct()
    size = col("size")
    n_skipped = col("n_unique") + col("place")
    postings = groups.select("*", posexplode("prefix").alias("place", "token")).select(
        *("token", "tile_group", "tile", "rank"),
        (size * similarity.percent).alias("need"),
        similarity.reach(size, n_skipped).alias("reach"),
    )
    tile_bounds = postings.groupBy("token", col("tile").alias("host")).agg(
        F.max("rank").alias("host_rank"),
        F.min("need").alias("host_need"),
        F.max("reach").alias("host_reach"),
    )
    max_ranks = postings.groupBy("token").agg(F.max("rank").alias("highest"))
    return (
        lookup(postings, max_ranks, "token", "inner")
        .filter("rank < highest")
        .join(tile_bounds, "token")
        .filter("rank < host_rank AND need <= host_reach AND host_need <= reach")
        .select("tile_group", "host")
        .distinct()
    )


def _assign_exact_comparisons(
    tiled_members: DataFrame, similarity: SimilarityConfig, materializer: Materializer
) -> DataFrame:
    """Assign tasks so that every candidate pair not already known to be connected shares one."""
    replicated = lookup(
        tiled_members,
        materializer(_find_candidate_tiles(tiled_members, similarity)),
        "tile_group",
        "inner",
    )
    replica_assignments = materializer(
        _split_by_weight(
            replicated.select("member", "component", "size", "host"), "host"
        )
    )
    part_counts = replica_assignments.select("host", "parts").distinct()
    local_assignments = (
        lookup(tiled_members.withColumnRenamed("tile", "host"), part_counts, "host")
        .filter(col("parts").isNotNull() | ~col("is_settled"))
        .withColumn("part", explode(sequence(lit(0), coalesce("parts", lit(1)) - 1)))
    )
    return union_all([replica_assignments, local_assignments]).withColumn(
        "task", xxhash64("host", "part")
    )


def jaccard_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the component's minimum id) per input row.

    ASCII letters are lowercased, and text shorter than a shingle forms a single shingle. Text is
    not truncated, and the similarity threshold is inclusive. Null or empty text matches nothing.
    Rows with the same id form one node with the links of all their texts. Rows with a null id have
    no links and a null component. Other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    texts = documents.select(document_key().alias("key"), "doc_id", "text")
    extract_shingles, build_profile = (
        functools.partial(step, similarity)
        for step in (_extract_shingles, _build_prefix_profile)
    )
    with eager_shuffle_cleanup(spark), interim_storage(spark) as materializer:
        profiles = materialize(
            with_corpus_counts(texts, extract_shingles, build_profile, PROFILES)
        )
        candidates = profiles.filter(col("doc_id").isNotNull() & (F.size("prefix") > 0))
        members = materializer(_members(texts, candidates, similarity))
        families = connected_components(
            _find_component_edges(
                _assign_oversized_families(members), members, similarity
            )
        )
        assignments = _assign_exact_comparisons(
            materializer(_place(members, families)), similarity, materializer
        )
        duplicate_edges = link_to_group_min(
            candidates.select("doc_id", "digest"), "doc_id", "digest"
        )
        edges = union_all(
            [
                duplicate_edges,
                families,
                _find_component_edges(assignments, members, similarity),
            ]
        )
        roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    sizes = profiles.select("doc_id", col("size").alias("n_shingles"))
    component = coalesce("root", "doc_id").alias("component_id")
    return sizes.join(roots, "doc_id", "left").select("doc_id", "n_shingles", component)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each component, ordered by id and then text, with all its columns.

    Rows with a null id belong to no component and are always kept.
    """
    doc_id, row_count = col("doc_id"), count("*")
    is_representative = (F.min("component_id") == doc_id).alias("is_least")
    duplicate_ids = materialize(
        jaccard_components(documents, similarity)
        .filter(doc_id.isNotNull())
        .groupBy("doc_id")
        .agg(is_representative, row_count.alias("rows"))
        .filter("NOT is_least OR rows > 1")
    )
    packed = documents.select("doc_id", struct("*").alias("document"))
    representative_rows = packed.join(
        duplicate_ids.filter("is_least"), "doc_id", "left_semi"
    )
    deduplicated = first_per_key(
        representative_rows, ["doc_id"], ["document.text", to_json("document")]
    )
    return (
        packed.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("document.*")
    )
