"""Bucketed checksums for comparing the ids in two copies of a table and locating differences."""

import hashlib
import itertools
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, left, lit, sequence

from settlekit.operators.frames import union_all
from settlekit.storage.scratch import materialize

BUCKET_PREFIX_LENGTH = 3
DIGEST_SCHEMA = (
    "source_name string, bucket_name string, row_count bigint, digest string"
)


def _compute_bucket_digests(counts: DataFrame) -> DataFrame:
    """Compute the MD5 of each bucket's sorted, pipe-delimited ids.

    Spark's `md5` needs its input as a single value, and a bucket can be too large for that.
    Instead, Spark sorts the ids, spilling to disk if needed, and they are hashed batch by batch.
    """

    def iter_bucket_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        """Split each batch at bucket boundaries and yield (bucket key, ids) pairs."""
        for batch in batches:
            keys = batch[["source_name", "bucket_name"]].to_numpy()
            ids = batch["id"].to_numpy()
            id_counts = batch["count"].to_numpy()
            boundaries = (keys[1:] != keys[:-1]).any(axis=1).nonzero()[0] + 1
            for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start]), ids[start:end].repeat(id_counts[start:end])

    def hash_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest_rows = []
        for key, chunks in itertools.groupby(
            iter_bucket_chunks(batches), lambda chunk: chunk[0]
        ):
            md5 = hashlib.md5(usedforsecurity=False)
            row_count = 0
            for _, ids in chunks:
                md5.update((("|" if row_count else "") + "|".join(ids)).encode())
                row_count += len(ids)
            digest_rows.append((*key, row_count, md5.hexdigest()))
        if digest_rows:
            yield pd.DataFrame(digest_rows)

    bucket_keys = ["source_name", "bucket_name"]
    sorted_ids = counts.repartition(*bucket_keys).sortWithinPartitions(
        *reversed(bucket_keys), "id"
    )
    return _split_large_counts(sorted_ids).mapInPandas(hash_buckets, DIGEST_SCHEMA)


def _split_large_counts(counts: DataFrame) -> DataFrame:
    """Split large counts across multiple rows, in two passes to keep the exploded arrays small."""
    count = col("count")
    for chunk_size in (1_000_000, 100):
        offsets = sequence(
            lit(0).cast("bigint"), count - 1, lit(chunk_size).cast("bigint")
        )
        counts = counts.withColumn("start", explode(offsets))
        counts = counts.withColumn(
            "count", least(count - col("start"), lit(chunk_size))
        )
    return counts.drop("start")


def fingerprint_tables(tables: Mapping[str, DataFrame], id_column: str) -> DataFrame:
    """Compute a digest per id-prefix bucket and a TOTAL digest over each table's buckets.

    Digests are independent of row order and file layout. Adding or removing an id affects only
    its bucket and the total.
    """
    ids = union_all(
        df.select(lit(name).alias("source_name"), col(id_column).alias("id"))
        for name, df in tables.items()
    )
    counts = ids.dropna().groupBy("source_name", "id").count()
    buckets = materialize(
        _compute_bucket_digests(
            counts.withColumn("bucket_name", left("id", lit(BUCKET_PREFIX_LENGTH)))
        )
    )
    # Hex ids produce at most 4,096 buckets, so the concatenated digests fit in a single value.
    totals = buckets.groupBy("source_name").agg(
        lit("TOTAL").alias("bucket_name"),
        F.sum("row_count").alias("row_count"),
        expr("md5(listagg(digest, '|') WITHIN GROUP (ORDER BY bucket_name))").alias(
            "digest"
        ),
    )
    return buckets.unionByName(totals)
