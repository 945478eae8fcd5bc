"""Pipeline stages that wrap the corpus operators.

Each takes the session, the previous stage's output and the corpus directory. All stages except
packing preserve the input columns, including extra columns of any name. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from settlekit.llm import recipe
from settlekit.llm.jaccard_join import drop_near_duplicates
from settlekit.llm.mixing import mix_sources
from settlekit.llm.packing import split_into_pieces, pack_pieces
from settlekit.llm.pseudonyms import pseudonymize
from settlekit.llm.shingle_sets import SimilarityConfig


def _select_with_row_struct(documents: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, and nest the row in a `whole` struct so added columns can't overwrite it."""
    return documents.select(*columns, struct("*").alias("whole"))


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus's labels.

    Only the text is scored, so duplicate rows get the same result and nulls in other columns have
    no effect. Null and empty texts are scored as having no words. The threshold is inclusive.
    """
    return documents.filter(
        recipe.quality_score(spark, corpus_dir) >= recipe.MIN_QUALITY_SCORE
    )


def keep_one_of_each(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Among rows with the same id, the one whose text sorts first is kept. Null and empty texts never
    match other texts, and all rows with a null id are kept.
    """
    return drop_near_duplicates(
        documents, SimilarityConfig(shingle_words=5, percent=80)
    )


def mask_personal_data(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so `n_chars` remains valid.

    No rows are dropped. Null and empty texts are unchanged, and equal values get equal pseudonyms.
    """
    masked = pseudonymize(
        _select_with_row_struct(documents, "text"), recipe.get_pseudonym_key(spark)
    )
    masked_row = col("whole").withField("text", col("text"))
    return masked.select(masked_row.alias("whole")).select("whole.*")


def mix_to_weights(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Sample towards the target weights without upsampling, as the input was just deduplicated.

    Null and empty texts have no tokens and are dropped. A null language or source forms its own
    stratum, and duplicate rows are kept or dropped together.
    """
    documents_with_domain = recipe.with_domain(
        _select_with_row_struct(documents, "doc_id", "text", "lang", "source")
    )
    return mix_sources(documents_with_domain, recipe.SINGLE_EPOCH_MIXTURE).select(
        "whole.*"
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Tokenize documents and return each piece's token ids and position in a training sequence.

    A null or empty text yields one piece containing only the EOS token. Duplicate rows and null
    ids get their own pieces, and `doc_id` is the only input column preserved.
    """
    tokenization = recipe.get_tokenization(recipe.TRAINING_TOKENIZER)
    pieces = split_into_pieces(documents, tokenization, recipe.SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), recipe.SEQUENCE_LENGTH
    )
