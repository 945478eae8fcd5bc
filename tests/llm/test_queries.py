"""Tests for the production queries, run against a directory of Parquet tables."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from settlekit.llm import queries, recipe
from settlekit.llm.tokenizing import tokenizer_path

EXPECTED_COLUMNS = {
    "token_counts": "doc_id n_words n_tokens n_unknown_words",
    "embedding_near_duplicates": "vec_id n_links component_id kept:boolean",
    "host_quality_rules": """
        doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:boolean
        kept:boolean
    """,
    "jaccard_groups": "doc_id n_shingles component_id",
    "source_mixture": "doc_id domain:string lang:string source:string epoch:int n_tokens",
    "pseudonymized_texts": "doc_id text:string n_pseudonyms",
    "repeated_passages": "doc_id n_words n_removed kept_sha256:string",
    "packed_sequences": "doc_id piece:int start length ids_crc32 sequence_id offset",
}


@pytest.mark.filterwarnings("ignore:anybody can undo")
@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_query_has_expected_schema_and_minimum_row_count(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, str(data_dir / "sf0.001"))
    expected = [
        (*column.split(":"), "bigint")[:2] for column in EXPECTED_COLUMNS[name].split()
    ]
    assert result_df.dtypes[: len(expected)] == expected
    assert result_df.toArrow().num_rows >= 200


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    scores = queries.quality_scores(spark, str(data_dir / "sf0.1")).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pandas()
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.97


def test_token_file_checksums_match_reference_tokenizer(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    start = 0
    expected = []
    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.ARCHIVE_TOKENIZER))
    for row in (
        pq.read_table(source_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(queries.coded_token_files(spark, str(source_dir)).collect()) == expected
    )
