"""Readers for the tables in a data directory. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch import schemas
from swipewatch.functions.scores import prediction
from swipewatch.schemas import Columns, SchemaError, ddl

TABLES = {
    "train_transactions": schemas.RAW_TRANSACTION,
    "test_transactions": schemas.RAW_TRANSACTION,
    "export_lines": schemas.FILE_LINE,
    "topic_messages": schemas.MESSAGE,
    "scored_transactions": schemas.STORED_PAYMENT,
    "evaluation_scores": schemas.LABELLED_SCORE,
    "model_inputs": {"model_name": "string"} | schemas.MODEL_INPUT,
    "model_nodes": {"model_name": "string"} | schemas.MODEL_NODE,
}
SPLITS = ("train", "test")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema declared in ``TABLES``."""
    return spark.read.schema(ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored payments and add their fraud predictions."""
    return with_prediction(read_table(spark, data_dir, "scored_transactions"))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the ``fraud_prediction`` column, which the data directory's scored table does not store."""
    return scored_df.withColumn("fraud_prediction", prediction())


def read_validated_parquet(
    spark: SparkSession, path: str, columns: Columns
) -> DataFrame:
    """Read external Parquet and validate its schema, so a missing column fails the job instead of reading as null."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in columns.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    return df.select(*columns)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read scored payments written as plain Parquet by another system, adding predictions at the default threshold."""
    return with_prediction(read_validated_parquet(spark, path, schemas.STORED_PAYMENT))


def read_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the train and test sets keyed by split name, validated against the transaction schema."""
    return {
        split: read_validated_parquet(
            spark,
            table_path(data_dir, f"{split}_transactions"),
            schemas.RAW_TRANSACTION,
        )
        for split in SPLITS
    }
