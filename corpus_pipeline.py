"""Pipeline that turns raw documents into packed training sequences, writing Parquet per stage."""

from pyspark.sql import DataFrame, SparkSession

from settlekit.llm import stages
from settlekit.llm.recipe import read_table
from settlekit.storage.scratch import output_folder

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each),
    ("personal_data", stages.mask_personal_data),
    ("source_mixture", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    output_path = output_folder(spark, output_dir)
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, documents, sf_dir)
        result.write.parquet(f"{output_path}/{name}")
        documents = spark.read.schema(result.schema).parquet(f"{output_path}/{name}")
    return documents
