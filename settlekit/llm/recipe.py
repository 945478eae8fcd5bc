"""Production settings shared by the corpus queries and the pipeline."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from settlekit.llm.mixing import MixtureLevel, Mixture
from settlekit.llm.quality_classifier import fit_quality_model
from settlekit.llm.tokenizing import Tokenization, tokenizer_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
ARCHIVE_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024

MIN_QUALITY_SCORE = 0.3
LABEL_FOLDS = 5

# Spark redacts settings with "secret" in their name when it logs the configuration.
PSEUDONYM_KEY_CONF = "spark.settlekit.pseudonymSecret"
INSECURE_PSEUDONYM_KEY = "for trial runs only"

# Curated sources by domain. Any other source is treated as general web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9"),
}
OTHER_DOMAIN = "web"

LEVELS = (
    MixtureLevel("domain", {"web": 0.5, "books": 0.2, "news": 0.2, "forums": 0.1}),
    MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, other_weight=0.05
    ),
    MixtureLevel("source"),
)
MULTI_EPOCH_MIXTURE = Mixture(LEVELS, budget_ratio=1.0, max_epochs=2)
SINGLE_EPOCH_MIXTURE = Mixture(LEVELS, budget_ratio=0.8, max_epochs=1)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenization(name: str, tokenizer_dir: str | None = None) -> Tokenization:
    return Tokenization(tokenizer_path(name, tokenizer_dir), END_ID)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the evaluation fold, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0


def quality_score(spark: SparkSession, corpus_dir: str) -> Column:
    """Train a model on the corpus's labelled documents and return a column that scores `text`."""
    documents = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return fit_quality_model(documents, labels).score(spark, col("text"))


def with_domain(documents: DataFrame) -> DataFrame:
    cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return documents.withColumn("domain", coalesce(*cases, lit(OTHER_DOMAIN)))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's key. If unset, warn and fall back to an insecure key for trial runs."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(f"anybody can undo pseudonyms unless {PSEUDONYM_KEY_CONF} is set")
    return (key or INSECURE_PSEUDONYM_KEY).encode()
