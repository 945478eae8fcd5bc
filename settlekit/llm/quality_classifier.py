"""Text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012). Binary features are scaled by their
log-count ratio between the two classes, which Spark computes over all labelled documents.
The hinge loss is minimized on a bounded sample by dual coordinate descent (Hsieh et al., 2008).
"""

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    shiftrightunsigned,
    xxhash64,
)

from settlekit.llm.arrays import row_sums, to_binary
from settlekit.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    prepare_workers,
    eager_shuffle_cleanup,
    slice_batches,
)
from settlekit.llm.text_features import (
    NUM_LEXICAL_FEATURES,
    NUM_FEATURES,
    extract_features,
)
from settlekit.operators.frames import union_all
from settlekit.storage.scratch import interim_storage

# Broadcast the labels up to this row count to avoid shuffling the texts.
BROADCAST_LABELS = 1_000_000

# Each class has one count per feature, followed by its document and active feature totals.
DOCUMENTS = NUM_FEATURES
ENTRIES = NUM_FEATURES + 1
COUNTS = (2, NUM_FEATURES + 2)


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training settings. The sample has at most `max_rows` documents, or fewer if its expected
    number of active features would exceed `max_indicators`. Features that occur in fewer than
    `min_documents` documents are ignored.
    """

    max_rows: int = 20_000
    max_indicators: int = 6_000_000
    min_documents: int = 3
    cost: float = 0.01
    max_epochs: int = 20
    tolerance: float = 0.05


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _feature_scales(slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a scale factor for each feature index in `slots`.

    Word n-grams are L2-normalized per text so they don't dominate other features in long texts.
    """
    is_lexical = slots < NUM_LEXICAL_FEATURES
    text_scales = (
        np.maximum(row_sums(is_lexical, offsets), 1).astype(np.float32) ** -0.5
    )
    return np.where(is_lexical, np.repeat(text_scales, np.diff(offsets)), np.float32(1))


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log-odds of good quality are `bias` plus the weighted, scaled features."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        indices, offsets = extract_features(texts)
        terms = np.multiply(
            self.weights[indices], _feature_scales(indices, offsets), dtype=np.float64
        )
        return _sigmoid(row_sums(terms, offsets) + self.bias)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is of good quality, based only on its full content.

        Identical texts get the same score. Null and empty texts are scored as having no words.
        """
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = slice_batches(pa.table({"text": texts}).to_batches(), "text")
            scores = [
                broadcast_model.value.probabilities(batch["text"]) for batch in batches
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return quality_score(text)


def _join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    should_broadcast = labels.count() <= BROADCAST_LABELS
    texts = documents.select("doc_id", "text")
    return texts.join(broadcast(labels) if should_broadcast else labels, "doc_id")


def _class_counts(labelled: DataFrame) -> DataFrame:
    """Count documents per class and feature. `cell` is a flat index into the shape `COUNTS`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(COUNTS, np.int64)
        for batch in batches:
            for label, label_counts in enumerate(counts):
                indices, offsets = extract_features(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                )
                label_counts[:NUM_FEATURES] += np.bincount(
                    indices, minlength=NUM_FEATURES
                )
                label_counts[[DOCUMENTS, ENTRIES]] += len(offsets) - 1, len(indices)
        yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        labelled.select("text", "label"), count_partition, "cell int, n long"
    )
    return partial_counts.groupBy("cell").agg(F.sum("n").alias("n"))


def _class_totals(counts: DataFrame) -> tuple[int, int, int]:
    """Return the total numbers of negative documents, positive documents and active features."""
    width = COUNTS[1]
    totals = Counter(dict(counts.filter(col("cell") % width >= NUM_FEATURES).collect()))
    return (
        totals[DOCUMENTS],
        totals[width + DOCUMENTS],
        totals[ENTRIES] + totals[width + ENTRIES],
    )


def log_count_ratios(
    counts: np.ndarray, class_sizes: np.ndarray, min_documents: int
) -> np.ndarray:
    """Return each feature's positive-to-negative log ratio, smoothed towards the pooled rate."""
    pooled_counts = counts.sum(axis=0)
    neg_rate, pos_rate = (
        counts / class_sizes[:, None]
        + (pooled_counts / class_sizes.sum() + 1) / class_sizes.min()
    )
    return np.where(pooled_counts >= min_documents, np.log(pos_rate / neg_rate), 0.0)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    training: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize hinge loss on sparse (indices, values) rows."""
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(training.max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            (indices, values), sign = rows[row], signs[row]
            gradient = sign * (weights.take(indices) @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), training.cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * sign * values
                bias += step * sign
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < training.tolerance:
            break
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds, using damped Newton steps."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(design @ coefficients)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 0.1 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, design.T @ (probs - targets))
    return coefficients


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, fraction: float, max_rows: int
) -> DataFrame:
    """Extract features for a fraction of the labelled documents, sampled and ordered by hash."""

    def featurize(batch: pa.RecordBatch) -> Columns:
        packed_indices = to_binary(*extract_features(batch["text"]))
        return {"draw": batch["draw"], "label": batch["label"], "slots": packed_indices}

    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    sampled = _join_labels(
        documents, labels.withColumn("draw", sample_key).filter(col("draw") < fraction)
    )
    features = map_batches(sampled, featurize, "draw double, label int, slots binary")
    return features.orderBy("draw", "slots").limit(max_rows)


def _sparse_row(
    packed_indices: pa.Scalar, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of one text's nonzero features."""
    indices = np.frombuffer(packed_indices.as_py(), np.int32)
    values = (
        ratios[indices] * _feature_scales(indices, np.array([0, len(indices)]))
    ).astype(np.float32)
    return indices[values != 0], values[values != 0]


def _fit(
    training: TrainingConfig, evidence: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit the weights and bias from the union of the class counts and the training sample."""
    counts = np.zeros(COUNTS, np.int64)
    sample_batches = []
    for batch in evidence:
        count_rows = batch.filter(batch["cell"].is_valid())
        counts.flat[count_rows["cell"].to_numpy()] = count_rows["n"].to_numpy()
        sample_batches.append(batch.filter(batch["cell"].is_null()))
    ratios = log_count_ratios(
        counts[:, :NUM_FEATURES], counts[:, DOCUMENTS], training.min_documents
    )
    sample = pa.Table.from_batches(sample_batches).sort_by("draw")
    rows = [_sparse_row(packed_indices, ratios) for packed_indices in sample["slots"]]

    is_positive = sample["label"].to_numpy() == 1
    weights, bias = dual_coordinate_descent(
        rows, np.where(is_positive, 1.0, -1.0), NUM_FEATURES, training
    )
    margins = np.array([weights[indices] @ values + bias for indices, values in rows])
    slope, intercept = _fit_platt_scaling(margins, is_positive)
    calibrated_weights = (slope * weights * ratios).astype(np.float32)
    yield {
        "weights": [calibrated_weights.tobytes()],
        "bias": [slope * bias + intercept],
    }


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Other label values, null labels and null ids are ignored; conflicting labels resolve to 0.
    Duplicate documents count once per row. Other columns of either table are ignored. If either
    class is missing, as with empty tables, every text scores (positives + 1) / (labelled + 2).
    """
    labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.min("quality").cast("int").alias("label"))
    spark = documents.sparkSession
    with eager_shuffle_cleanup(spark), interim_storage(spark) as store:
        counts = store(_class_counts(_join_labels(documents, labels)))
        n_neg, n_pos, n_active = _class_totals(counts)
        if not (n_neg and n_pos):
            return QualityModel(
                np.zeros(NUM_FEATURES, np.float32), math.log((n_pos + 1) / (n_neg + 1))
            )

        fraction = min(
            training.max_rows / (n_neg + n_pos), training.max_indicators / n_active
        )
        # Both fit in one task: the feature space bounds the counts and `training` caps the sample.
        training_data = union_all(
            [
                counts,
                _sample_training_data(documents, labels, fraction, training.max_rows),
            ]
        )
        fit = functools.partial(_fit, training)
        schema = "weights binary, bias double"
        (model,) = map_partitions(
            training_data.repartition(1), fit, schema, sized_by=None
        ).collect()
    return QualityModel(np.frombuffer(model.weights, np.float32), model.bias)
