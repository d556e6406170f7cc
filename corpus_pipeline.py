"""Corpus pipeline: filter by quality and toxicity, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the full output of the previous stage. The classifiers are trained on the labelled documents in the
data directory, so a document's score does not depend on the rest of the stage's input.
"""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.llm.byte_pairs import encode_documents
from swipewatch.llm.decontamination import drop_leaks
from swipewatch.llm.jaccard_join import drop_near_duplicates
from swipewatch.llm.queries import THRESHOLD, fit_quality, fit_toxicity
from swipewatch.llm.tables import read_table
from swipewatch.workspace import make_run_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, or whose text is null or has no words."""
    return fit_quality(spark, sf_dir).keep_good(docs, THRESHOLD)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic passage. Null and empty texts are kept."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs, THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Null and empty texts never match."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids (empty for null text), token count and round-trip check result."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes Parquet under ``output`` for the next to read."""
    output_dir = output or make_run_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
