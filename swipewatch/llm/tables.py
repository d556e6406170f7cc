"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.filesystem import FileSystem
from swipewatch.sources.tables import table_path

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

_MIN_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES``, repartitioning it if it is too small to give each core an input split."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path).select(*TABLES[name])
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if FileSystem(spark, path).size(path) < num_cores * _MIN_BYTES_PER_CORE
        else df
    )
