import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from settlekit.llm import quality_classifier
from settlekit.llm.quality_classifier import (
    TrainingConfig,
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
)
from settlekit.operators.frames import create_small_df
from tests.llm.corpus import (
    documents,
    junk,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_log_count_ratios_favour_class_with_higher_feature_frequency():
    counts = np.array([[40, 10, 1, 2], [4, 40, 200, 0]])
    ratios = log_count_ratios(counts, np.array([100, 400]), min_documents=3)
    assert np.sign(ratios).tolist() == [-1, 0, 1, 0]


def test_dual_coordinate_descent_finds_maximum_margin():
    points = [(1.0, 1), (3.0, 1), (-1.0, -1), (-2.0, -1)]
    rows = [(np.array([0]), np.array([value])) for value, _ in points]
    config = TrainingConfig(cost=100, max_epochs=500, tolerance=1e-6)
    weights, bias = dual_coordinate_descent(
        rows, np.array([y for _, y in points]), 1, config
    )
    assert (weights[0], bias) == pytest.approx((1, 0), abs=1e-3)


@pytest.mark.parametrize("training", [TrainingConfig(), TrainingConfig(max_rows=200)])
def test_classifies_held_out_documents_and_scores_edge_cases(spark, training):
    rng = random.Random(0)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(30, 300))) for n in range(700)
    ]
    labels = [(n, min(n % 4, 1)) for n in range(400)]
    labels += [
        (0, 1),
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (9_999, 1),
        (10_000, 0),
        (10_001, 0),
    ]
    corpus_df = add_conflicting_columns(documents(spark, rows + edge_case_rows()))
    labels_df = add_conflicting_columns(create_small_df(spark, labels, LABELS_SCHEMA))

    model = fit_quality_model(corpus_df, labels_df, training)
    scored_rows = corpus_df.select("doc_id", model.score(spark, col("text"))).collect()
    scores = dict(scored_rows)
    assert np.mean([(scores[n] >= 0.3) == bool(n % 4) for n in range(400, 700)]) >= 0.98
    assert len(scored_rows) == len(rows + edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[10_000] == scores[10_001] == scores[10_002] < 0.3

    clean_text = prose(rng, 3_000)
    clean_score, spam_suffix_score = model.probabilities(
        pa.array([clean_text, clean_text + " spam!!" * 9_000])
    )
    assert spam_suffix_score < clean_score


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 1 / 2), ([(1, "a"), (2, "b")], 3 / 4)]
)
def test_predicts_prior_when_a_class_is_missing(spark, rows, expected):
    model = fit_quality_model(
        documents(spark, rows), create_small_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    assert model.probabilities(pa.array(["any text", None])) == pytest.approx(expected)


def test_broadcast_and_shuffle_joins_produce_same_model(spark, settings, monkeypatch):
    rng = random.Random(0)
    corpus_df = documents(
        spark, [(n, (prose if n % 4 else junk)(rng, 80)) for n in range(200)]
    )
    labels_df = create_small_df(
        spark, [(n, min(n % 4, 1)) for n in range(200)], LABELS_SCHEMA
    )
    broadcast_model = fit_quality_model(corpus_df, labels_df)

    monkeypatch.setattr(quality_classifier, "BROADCAST_LABELS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffle_model = fit_quality_model(corpus_df, labels_df)
    assert shuffle_model.bias == broadcast_model.bias and np.array_equal(
        shuffle_model.weights, broadcast_model.weights
    )
