"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing
the corpus tables. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pricestrata.llm.decontamination import drop_contaminated
from pricestrata.llm.line_templates import drop_recurring_lines
from pricestrata.llm.quality import drop_low_quality
from pricestrata.llm.queries import pack_documents, quality_model, read_table
from pricestrata.llm.simhash import SimHashConfig, drop_near_duplicates
from pricestrata.sources.scratch import create_scratch_dir, scratch_scope, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents and recompute ``n_chars``."""
    return drop_recurring_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        output_dir = create_scratch_dir(spark)
        with scratch_scope():
            docs = stage(stage_fn(spark, docs, sf_dir), output_dir)
    return docs
