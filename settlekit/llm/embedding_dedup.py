"""Near-duplicate detection for embeddings using proximity graph search.

Graphs are built on overlapping clusters and their adjacency lists are merged. Each vector is then
queried against the merged graph within each of its clusters. Candidates are verified in double
precision and counted inside the task, so pairs are never materialized as rows. A brute-force audit
estimates recall, and the search is retried with wider parameters if recall is too low.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from settlekit.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    to_binary,
    to_list_array,
)
from settlekit.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    eager_shuffle_cleanup,
)
from settlekit.llm.proximity_graph import (
    GraphParams,
    edges_to_graph,
    build_graph,
    range_search,
    filter_pairs_by_cosine,
)
from settlekit.llm.vector_cells import (
    build_overlapping_cells,
    shuffle_deterministically,
    unit_matrix,
)
from settlekit.operators.components import connected_components
from settlekit.operators.frames import first_per_key
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import Materializer, interim_storage, materialize

# The search uses single precision, so pairs within this margin of the threshold go to verification.
SEARCH_TOLERANCE = 1e-4


class RecallError(RuntimeError):
    """Raised when audited recall is still below the minimum after the last search attempt."""


@dataclass(frozen=True)
class Search:
    """Parameters for the graph search and recall audit.

    Cells hold about `cell_rows` / 2 rows; oversized cells are split into shards of `shard_rows`.
    The audit compares `audit_queries` vectors, sampled by hash, against all other vectors.
    """

    min_cosine: float = 0.93
    cell_rows: int = 768
    shard_rows: int = 1_536
    overlap: int = 3
    graph: GraphParams = GraphParams()
    audit_queries: int = 2_000
    min_recall: float = 0.95
    attempts: int = 3

    def widened(self) -> "Search":
        graph = replace(self.graph, beam=2 * self.graph.beam)
        return replace(self, overlap=self.overlap + 1, graph=graph)


def _normalize(batch: pa.RecordBatch) -> Columns:
    """L2-normalize each vector, returning null for null, zero or non-finite vectors."""
    values, offsets = from_list_array(batch["embedding"])
    row_indices = offsets_to_row_indices(offsets)
    max_abs = np.zeros(len(batch))
    with np.errstate(all="ignore"):
        np.maximum.at(max_abs, row_indices, np.abs(values))
        values = values / max_abs[row_indices]
        values /= np.sqrt(row_sums(values**2, offsets))[row_indices]
    unit_vectors = pc.if_else(
        np.isfinite(max_abs) & (max_abs > 0), to_binary(values, offsets), None
    )
    return {"vec_id": batch["vec_id"], "space": batch["space"], "unit": unit_vectors}


def _unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid unit vector per id, with its `space` (label/dimension hash) and `digest`."""
    comparable = embeddings.filter("vec_id IS NOT NULL AND label IS NOT NULL").select(
        "vec_id",
        col("embedding").cast("array<double>"),
        xxhash64("label", F.size("embedding")).alias("space"),
    )
    normalized = map_batches(
        comparable, _normalize, "vec_id long, space long, unit binary", None
    )
    digest = unhex(sha2(concat(F.hex("space").cast("binary"), "unit"), 256))
    with_digest = normalized.filter("unit IS NOT NULL").withColumn("digest", digest)
    return first_per_key(with_digest, ["vec_id"], ["digest"])


def _build_shard_graph(shape: GraphParams, shard: pa.RecordBatch) -> Columns:
    shard = shuffle_deterministically(shard)
    graph = build_graph(unit_matrix(shard).astype(np.float32), shape)[:-1]
    sources, columns = np.nonzero(graph < len(shard))
    offsets = np.searchsorted(sources, np.arange(len(shard) + 1))
    neighbours = to_list_array(shard["vec_id"].take(graph[sources, columns]), offsets)
    shard_columns = {name: shard[name] for name in ("vec_id", "cell", "part", "parts")}
    return {**shard_columns, "neighbours": neighbours}


def _build_merged_graph(
    points: DataFrame, search: Search, materializer: Materializer
) -> DataFrame:
    """Return each point's `shards` and the union of its `neighbours` across them."""
    cells = build_overlapping_cells(
        points, search.cell_rows, search.overlap, search.min_cosine, materializer
    )
    num_parts = ceil(col("size") / search.shard_rows)
    adjacency_lists = map_groups(
        cells.withColumns(
            {"parts": num_parts, "part": pmod(xxhash64("cell", "vec_id"), num_parts)}
        ),
        ["cell", "part"],
        functools.partial(_build_shard_graph, search.graph),
        "vec_id long, cell long, part long, parts long, neighbours array<long>",
    )
    return adjacency_lists.groupBy("vec_id").agg(
        collect_list(struct("cell", "part", "parts")).alias("shards"),
        sort_array(array_distinct(flatten(collect_list("neighbours")))).alias(
            "neighbours"
        ),
    )


def _clear_unowned_links(links: np.ndarray, nodes: pa.RecordBatch) -> None:
    """Clear links owned by another task to avoid double counting.

    These are pairs that share a lower-numbered cell or, in a two-shard task, the same shard.
    """
    cells, offsets = from_list_array(nodes["cells"])
    lower_indices = np.flatnonzero(cells < nodes["cell"][0].as_py())
    lower_indices = lower_indices[np.argsort(cells[lower_indices])]
    node_groups = np.split(
        offsets_to_row_indices(offsets)[lower_indices],
        find_run_offsets(cells[lower_indices])[1:-1],
    )
    parts = nodes["part"].to_numpy()
    if nodes["low"][0] != nodes["high"][0]:
        node_groups += [np.flatnonzero(parts == part) for part in np.unique(parts)]
    for group in node_groups:
        links[np.ix_(group, group)] = False


def _find_component_roots(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    roots, unvisited = ids.copy(), links.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(links[frontier].any(axis=0) & unvisited)
    return roots


def _search_shards(search: Search, nodes: pa.RecordBatch) -> Columns:
    """Search one shard, or two shards of the same cell, and count each node's verified links."""
    nodes = shuffle_deterministically(nodes)
    vectors = unit_matrix(nodes)
    ids = nodes["vec_id"].to_numpy()
    size = len(nodes)
    neighbours, offsets = from_list_array(nodes["neighbours"])
    targets = (
        pc.index_in(neighbours, value_set=nodes["vec_id"]).fill_null(size).to_numpy()
    )
    graph = edges_to_graph(
        offsets_to_row_indices(offsets)[targets < size],
        targets[targets < size],
        size,
        size,
    )

    links = np.zeros((size, size), bool)
    vectors_f32 = vectors.astype(np.float32)
    regions = nodes["part"].to_numpy()
    relaxed_threshold = search.min_cosine - SEARCH_TOLERANCE
    for queries, candidates in range_search(
        vectors_f32, graph, regions, relaxed_threshold, search.graph
    ):
        links[queries] = filter_pairs_by_cosine(
            vectors[queries], vectors, candidates, search.min_cosine
        )
    links |= links.T
    np.fill_diagonal(links, False)
    _clear_unowned_links(links, nodes)

    linked = np.flatnonzero(links.any(axis=1))
    copies = nodes["copies"].to_numpy()
    return {
        "vec_id": ids[linked],
        "root": _find_component_roots(links, ids)[linked],
        "n_points": links[linked].sum(axis=1),
        "n_vectors": np.array([copies[links[node]].sum() for node in linked], np.int64),
    }


def _find_links(
    points: DataFrame, search: Search, materializer: Materializer
) -> DataFrame:
    """Return the local component `root` and link counts for each linked point in each task."""
    assignments = (
        points.select("vec_id", "unit", "copies")
        .join(_build_merged_graph(points, search, materializer), "vec_id")
        .select("*", col("shards.cell").alias("cells"), inline("shards"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
    )
    return map_groups(
        assignments.drop("shards"),
        ["cell", "low", "high"],
        functools.partial(_search_shards, search),
        "vec_id long, root long, n_points long, n_vectors long",
    )


def _group_by_space(points: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    points = points.sort_by("space")
    for start, stop in itertools.pairwise(find_run_offsets(points["space"].to_numpy())):
        yield points["space"][start].as_py(), points.slice(start, stop - start)


def _estimate_recall(
    points: DataFrame, link_counts: DataFrame, search: Search
) -> float:
    """Return the mean recall over the sampled points, or 1 if none of them has a true link."""
    points = points.select("vec_id", "space", "unit")
    sample = points.orderBy(xxhash64("vec_id")).limit(search.audit_queries).toArrow()
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        {
            space: (queries["vec_id"].to_numpy(), unit_matrix(queries))
            for batch in sample.combine_chunks().to_batches()
            for space, queries in _group_by_space(batch)
        }
    )

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for space, block in itertools.chain.from_iterable(
            map(_group_by_space, batches)
        ):
            if space in broadcast_queries.value:
                ids, queries = broadcast_queries.value[space]
                is_link = queries @ unit_matrix(block).T >= search.min_cosine
                is_link &= ids[:, None] != block["vec_id"].to_numpy()
                yield {"vec_id": ids, "n": is_link.sum(axis=1)}

    partial_counts = map_partitions(
        points, count_true_links, "vec_id long, n long", sized_by="unit"
    )
    expected = (
        partial_counts.filter("n > 0").groupBy("vec_id").agg(F.sum("n").alias("n"))
    )
    recall = avg(coalesce("n_points", lit(0)) / col("n"))
    return (
        expected.join(link_counts, "vec_id", "left")
        .agg(coalesce(recall, lit(1.0)))
        .first()[0]
    )


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("vec_id").agg(
        *[F.sum(name).alias(name) for name in ("n_points", "n_vectors")]
    )


def _find_links_with_recall_check(
    points: DataFrame, search: Search, materializer: Materializer
) -> tuple[DataFrame, float]:
    for _ in range(search.attempts):
        links = materializer(_find_links(points, search, materializer))
        recall = _estimate_recall(points, _sum_link_counts(links), search)
        if recall >= search.min_recall:
            return links, recall
        search = search.widened()
    raise RecallError(f"a recall of {recall:.3f} is below {search.min_recall}")


def find_embedding_duplicates(
    embeddings: DataFrame, search: Search = Search()
) -> DataFrame:
    """Link vectors with the same `label` and a cosine similarity of at least `min_cosine`.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` (the minimum id in the
    connected component), `kept` (whether the row has that id) and the run's `audited_recall`.

    A row has no links if its label is null, or if its `embedding` is null, empty, zero or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Rows with the
    same id are represented by one of their valid vectors and share its result. Rows with a null id
    are kept with a null component. Other columns are ignored, and empty input gives empty output.
    """
    spark = embeddings.sparkSession
    with eager_shuffle_cleanup(spark), interim_storage(spark) as materializer:
        vectors = materializer(_unit_vectors(embeddings))
        representative_columns = [
            F.min(name).alias(name) for name in ("vec_id", "space", "unit")
        ]
        points = materializer(
            vectors.groupBy("digest").agg(
                count("*").alias("copies"), *representative_columns
            )
        )
        links, recall = _find_links_with_recall_check(points, search, materializer)
        edges = (
            links.filter("vec_id != root")
            .selectExpr("vec_id AS node", "root")
            .distinct()
        )
        results_by_digest = (
            points.select("vec_id", "digest", "copies")
            .join(_sum_link_counts(links), "vec_id", "left")
            .join(
                connected_components(edges).withColumnRenamed("node", "vec_id"),
                "vec_id",
                "left",
            )
            .selectExpr(
                "digest",
                "coalesce(n_vectors, 0) + copies - 1 AS n_links",
                "coalesce(root, vec_id) AS root",
            )
            .filter("n_links > 0")
        )
        members = vectors.select("vec_id", "digest")
        linked = materialize(lookup(members, results_by_digest, "digest", "inner"))

    component = coalesce("root", "vec_id")
    return (
        embeddings.select("vec_id")
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
            lit(recall).alias("audited_recall"),
        )
    )
