"""Queries that run each corpus operator with its production settings on a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from settlekit.llm import recipe
from settlekit.llm.embedding_dedup import Search, find_embedding_duplicates
from settlekit.llm.host_rules import apply_host_rules
from settlekit.llm.jaccard_join import jaccard_components
from settlekit.llm.mixing import mix_sources
from settlekit.llm.packing import split_into_pieces, pack_pieces
from settlekit.llm.pseudonyms import pseudonymize
from settlekit.llm.recipe import read_table
from settlekit.llm.shingle_sets import SimilarityConfig
from settlekit.llm.substrings import remove_repeated_passages
from settlekit.llm.token_files import read_token_files, write_token_files
from settlekit.llm.tokenizing import tokenizer_path
from settlekit.llm.wordpiece import count_word_pieces, sentencepiece_vocabulary
from settlekit.storage.scratch import output_folder


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's tokens using greedy WordPiece matching."""
    vocabulary = sentencepiece_vocabulary(tokenizer_path(recipe.COUNTING_VOCABULARY))
    return count_word_pieces(read_table(spark, corpus_dir, "documents"), vocabulary)


def embedding_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find each vector's near-duplicate matches and connected component within its label."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return find_embedding_duplicates(embeddings, Search(min_cosine=0.93))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's score, predicted quality and holdout flag."""
    documents = read_table(spark, corpus_dir, "documents")
    score = recipe.quality_score(spark, corpus_dir)
    held_out = recipe.is_held_out().alias("held_out")
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= recipe.MIN_QUALITY_SCORE).cast("int")
    )


def host_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using `source` as the host."""
    return apply_host_rules(read_table(spark, corpus_dir, "documents"), col("source"))


def coded_token_files(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's checksum."""
    token_dir = output_folder(spark, output_dir)
    documents = read_table(spark, corpus_dir, "documents")
    write_token_files(
        documents, token_dir, recipe.get_tokenization(recipe.ARCHIVE_TOKENIZER)
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def jaccard_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to connected components at 90% Jaccard similarity of three-word shingles."""
    documents = read_table(spark, corpus_dir, "documents")
    return jaccard_components(documents, SimilarityConfig(shingle_words=3, percent=90))


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample the documents for each training epoch according to the target weights."""
    documents = recipe.with_domain(read_table(spark, corpus_dir, "documents"))
    mixed = mix_sources(documents, recipe.MULTI_EPOCH_MIXTURE)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def pseudonymized_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return pseudonymize(documents, recipe.get_pseudonym_key(spark))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, corpus_dir, "documents"), window_words=35
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece with its checksum and position in a training sequence."""
    documents = read_table(spark, corpus_dir, "documents")
    tokenization = recipe.get_tokenization(recipe.TRAINING_TOKENIZER)
    pieces = split_into_pieces(documents, tokenization, recipe.SEQUENCE_LENGTH)
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksums, recipe.SEQUENCE_LENGTH)
