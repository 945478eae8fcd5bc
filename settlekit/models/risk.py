"""Predict which new transactions are likely to go unmatched.

A logistic regression over status, currency, industry and the merchant's historical miss ratio,
where a miss is a transaction that did not match. Many transactions share the same feature values,
so the history is pre-aggregated into weighted rows and training cost doesn't grow with the number
of payments.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    log,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from settlekit.functions.measures import ratio, sum_or_zero, sum_columns
from settlekit.operators.frames import create_small_df, union_all
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import materialize

FEATURE_COLUMNS = ("status", "currency", "primary_cnae")

# Smoothing pseudo-count added to both a merchant's observed and expected misses.
PRIOR_MISSES = 10.0

# The merchant feature is computed out-of-fold for training rows to avoid target leakage.
NUM_FOLDS = 5


def _smoothed_log_miss_ratio(misses: Column, expected: Column) -> Column:
    """Return the log ratio of a merchant's observed to expected misses, shrunk towards 0."""
    return F.round(log((misses + PRIOR_MISSES) / (expected + PRIOR_MISSES)), 2)


def _aggregate_history(history: DataFrame) -> DataFrame:
    """Aggregate payments, misses and expected misses by merchant, features and fold."""
    fold = pmod(xxhash64("transaction_id"), NUM_FOLDS).alias("fold")
    counts = materialize(
        history.groupBy("merchant_id", *FEATURE_COLUMNS, fold).agg(
            count("*").alias("payments"), F.sum("label").alias("misses")
        )
    ).withColumn("segment", struct("status", "currency"))
    miss_rates = counts.groupBy("segment").agg(
        ratio(F.sum("misses"), F.sum("payments")).alias("rate")
    )
    return lookup(counts, miss_rates, "segment").withColumn(
        "expected", col("payments") * col("rate")
    )


def _build_training_rows(counts: DataFrame) -> DataFrame:
    """Build weighted training examples. Even a large merchant has only a few aggregated rows."""

    def sum_out_of_fold(name: str) -> Column:
        merchant_total = F.sum(name).over(Window.partitionBy("merchant_id"))
        return merchant_total - F.sum(name).over(
            Window.partitionBy("merchant_id", "fold")
        )

    log_miss_ratio = _smoothed_log_miss_ratio(
        sum_out_of_fold("misses"), sum_out_of_fold("expected")
    )
    label_counts = array(col("payments") - col("misses"), col("misses"))
    observed = (
        counts.withColumn(
            "track_record", when(isnull("merchant_id"), 0.0).otherwise(log_miss_ratio)
        )
        .groupBy(*FEATURE_COLUMNS, "track_record")
        .agg(*sum_columns("payments", "misses"))
        .select(
            *FEATURE_COLUMNS,
            "track_record",
            posexplode(label_counts).alias("label", "weight"),
        )
    )
    # One pseudo-observation per class keeps the fit finite when the history lacks either class.
    prior_rows = [(0.0, label, 1) for label in (0, 1)]
    prior = create_small_df(
        counts.sparkSession, prior_rows, "track_record double, label int, weight long"
    )
    return union_all([observed.filter(col("weight") > 0), prior])


@dataclass(frozen=True)
class RiskModel:
    """The fitted pipeline and the smoothed log miss ratio of each merchant seen in training."""

    pipeline: PipelineModel
    track_records: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> "RiskModel":
        """Train on transactions with `merchant_id`, the feature columns and `label` (1 for a miss)."""
        counts = _aggregate_history(history)
        hasher = FeatureHasher(
            inputCols=[*FEATURE_COLUMNS, "track_record"],
            outputCol="features",
            numFeatures=2**14,
        )
        regression = LogisticRegression(
            weightCol="weight", regParam=0.001, maxIter=30, tol=1e-5
        )
        # Sort to fix the summation order, so the same examples give the same coefficients.
        examples = _build_training_rows(counts).hint("rebalance")
        training_df = materialize(examples.sortWithinPartitions(*examples.columns))
        track_records = counts.groupBy("merchant_id").agg(
            _smoothed_log_miss_ratio(F.sum("misses"), F.sum("expected")).alias(
                "track_record"
            )
        )
        return cls(
            Pipeline(stages=[hasher, regression]).fit(training_df), track_records
        )

    def save(self, path: str) -> None:
        self.pipeline.save(f"{path}/pipeline")
        self.track_records.write.parquet(f"{path}/track_records")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        track_records = spark.read.parquet(f"{path}/track_records")
        return cls(PipelineModel.load(f"{path}/pipeline"), track_records)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add the predicted `risk`. Unseen or null merchants are treated as average."""
        enriched = lookup(transactions, self.track_records, "merchant_id").fillna(
            {"track_record": 0}
        )
        risk = F.round(vector_to_array(col("probability"))[1], 6)
        return self.pipeline.transform(enriched).select(
            *transactions.columns, risk.alias("risk")
        )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, Brier score, mean risk and mean label over the labelled rows.

    Scores are rounded to four decimals for the ROC curve, so it has at most 10,001 points.
    """
    label, risk = col("label"), col("risk")
    score_bins = (
        scored.filter(label.isNotNull())
        .groupBy(F.round(risk, 4).alias("level"))
        .agg(
            F.sum(label).alias("misses"),
            F.sum(1 - label).alias("matches"),
            F.sum(risk).alias("risk"),
            F.sum((risk - label) ** 2).alias("squared_error"),
        )
    )
    negatives_below = (
        F.sum("matches").over(Window.orderBy("level")) - col("matches") / 2
    )
    row_count = sum_or_zero("misses") + sum_or_zero("matches")
    pair_count = F.sum("misses").cast("double") * F.sum("matches")
    return score_bins.withColumn("ordered_pairs", col("misses") * negatives_below).agg(
        row_count.alias("labelled_rows"),
        ratio(F.sum("ordered_pairs"), pair_count).alias("area_under_roc"),
        ratio(F.sum("squared_error"), row_count).alias("brier_score"),
        ratio(F.sum("risk"), row_count).alias("mean_risk"),
        ratio(F.sum("misses"), row_count).alias("mean_label"),
    )
