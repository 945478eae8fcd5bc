"""Hierarchically cluster unit vectors into overlapping cells that each fit in a single task."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from settlekit.llm.arrays import from_binary
from settlekit.llm.batches import Columns, map_groups
from settlekit.llm.proximity_graph import fit_centroids
from settlekit.llm.words import mix64
from settlekit.operators.frames import union_all
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import Materializer

# Maximum child cells per split, and the approximate sample size per child for fitting centroids.
MAX_CHILDREN = 512
SAMPLE_PER_CHILD = 32

ASSIGNED_PER_TASK = 8_192

# A cell retaining at least this fraction of its parent's rows is too dense to split further.
DENSE_CLUSTER_FRACTION = 0.8


def unit_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Return the `unit` column as a float64 matrix. All vectors must have the same dimension."""
    return np.require(from_binary(rows["unit"], np.float64)[0], None, "A").reshape(
        len(rows), -1
    )


def shuffle_deterministically(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sort rows by a hash of `vec_id`, giving a pseudorandom order independent of input order."""
    return rows.take(np.argsort(mix64(rows["vec_id"].to_numpy().view(np.uint64))))


def _fit_cell_centroids(min_cosine: float, sample: pa.RecordBatch) -> Columns:
    num_centroids = sample["children"][0].as_py()
    centroids = fit_centroids(
        unit_matrix(shuffle_deterministically(sample)), num_centroids, min_cosine
    )
    return {
        "cell": sample["cell"][:1],
        "tasks": sample["tasks"][:1],
        "unit": [centroids.tobytes()],
    }


def _assign_to_centroids(
    overlap: int, min_cosine: float, rows: pa.RecordBatch
) -> Columns:
    """Assign each vector to its nearest centroids, pruning cells too distant to contain a match."""
    members = rows.filter(rows["vec_id"].is_valid())
    if not len(members):
        return dict.fromkeys(("vec_id", "unit", "cell", "size", "child"), ())
    vectors = unit_matrix(members)
    centroids = unit_matrix(rows.filter(rows["vec_id"].is_null())).reshape(
        -1, vectors.shape[1]
    )
    cosines = vectors @ centroids.T
    nearest = np.argsort(-cosines, axis=1)[:, :overlap]
    angles = np.arccos(np.take_along_axis(cosines, nearest, axis=1).clip(-1, 1))
    row_indices, ranks = np.nonzero(angles <= angles[:, :1] + 2 * np.arccos(min_cosine))
    columns = {
        name: members[name].take(row_indices)
        for name in ("vec_id", "unit", "cell", "size")
    }
    return {**columns, "child": nearest[row_indices, ranks]}


def _split_cells(
    members_df: DataFrame, cell_rows: int, overlap: int, min_cosine: float
) -> DataFrame:
    size = col("size")
    members_df = members_df.withColumns(
        {
            "children": least(ceil(2 * overlap * size / cell_rows), lit(MAX_CHILDREN)),
            "tasks": ceil(size / ASSIGNED_PER_TASK),
        }
    )
    hash_bucket = pmod(xxhash64("vec_id", "cell"), size)
    sample = members_df.filter(hash_bucket < SAMPLE_PER_CHILD * col("children"))
    centroids_df = map_groups(
        sample,
        ["cell"],
        functools.partial(_fit_cell_centroids, min_cosine),
        "cell long, tasks long, unit binary",
    )
    salted_df = union_all(
        [
            members_df.withColumn("task", hash_bucket % col("tasks")),
            centroids_df.withColumn(
                "task", explode(sequence(lit(0), col("tasks") - 1))
            ),
        ]
    )
    assigned_df = map_groups(
        salted_df,
        ["cell", "task"],
        functools.partial(_assign_to_centroids, overlap, min_cosine),
        "vec_id long, unit binary, cell long, size long, child long",
    )
    child_cell = xxhash64("cell", "child").alias("cell")
    return assigned_df.select(
        "vec_id",
        "unit",
        child_cell,
        (DENSE_CLUSTER_FRACTION * size).alias("clump_size"),
    )


def build_overlapping_cells(
    vectors_df: DataFrame,
    cell_rows: int,
    overlap: int,
    min_cosine: float,
    materialize: Materializer,
) -> DataFrame:
    """Assign vectors to cells, returning `vec_id`, `unit`, `cell` and the cell's `size`.

    Vectors with different `space` values never share a cell. Each level assigns a vector to up to
    `overlap` cells. Only clusters that are too dense to split can exceed `cell_rows` rows.
    """
    members_df = vectors_df.select(
        "vec_id",
        "unit",
        col("space").alias("cell"),
        lit(float("inf")).alias("clump_size"),
    )
    should_split = (col("size") > cell_rows) & (col("size") < col("clump_size"))
    leaf_dfs = []
    while True:
        sizes_df = materialize(
            members_df.groupBy("cell", "clump_size").agg(count("*").alias("size"))
        )
        members_df = members_df.drop("clump_size")
        leaf_dfs.append(
            lookup(members_df, sizes_df.filter(~should_split), "cell", "inner")
        )
        if sizes_df.filter(should_split).isEmpty():
            return union_all(leaf_dfs).drop("clump_size")
        oversized_df = lookup(
            members_df, sizes_df.filter(should_split), "cell", "inner"
        )
        members_df = materialize(
            _split_cells(oversized_df, cell_rows, overlap, min_cosine)
        )
