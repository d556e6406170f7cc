"""Jobs that run each corpus operator over its full input table in a data directory."""

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.byte_pairs import BytePairCodec
from swipewatch.llm.decontamination import mark_leaks
from swipewatch.llm.html_extraction import extract_main_text
from swipewatch.llm.jaccard_join import near_duplicate_classes
from swipewatch.llm.neighbours import PartitionedIndex
from swipewatch.llm.quality import QualityClassifier
from swipewatch.llm.tables import read_table
from swipewatch.llm.token_counts import count_tokens
from swipewatch.llm.toxicity import ToxicityClassifier
from swipewatch.llm.warc import PAGE_ID_HEADER, read_archives, write_archives
from swipewatch.operators.lookup import look_up
from swipewatch.workspace import materialize, make_run_path

# Minimum classifier score for a positive prediction.
THRESHOLD = 0.7


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's payload metadata, resolving revisit records."""
    archive_dir = output or make_run_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir, strict=True).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        "record_type",
        F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias("holder"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
    )
    records = materialize(records)
    is_revisit = F.col("record_type") == "revisit"
    payloads = (
        records.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter(is_revisit).select("page_id", "record_type", "holder")
    referenced_payloads = payloads.join(revisits.select("holder").distinct(), "holder")
    resolved_revisits = look_up(
        revisits, referenced_payloads, ["holder"], ["page_id"], "left"
    )
    all_records = records.filter(~is_revisit).unionByName(
        resolved_revisits, allowMissingColumns=True
    )
    return all_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are contaminated with a benchmark item."""
    return mark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, context_tokens: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context_tokens)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_every``, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PartitionedIndex(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded text."""
    fields = {
        "n_tokens": pa.int64(),
        "ids_sha256": pa.string(),
        "decoded_sha256": pa.string(),
    }
    digests = (
        BytePairCodec(spark)
        .round_trip("text", _compute_digests, fields)
        .alias("digests")
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it was held out from training."""
    return _score_holdout(
        spark, data_dir, _is_quality_holdout(), fit_quality(spark, data_dir).score()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from training."""
    return _score_holdout(
        spark, data_dir, _is_toxicity_holdout(), fit_toxicity(spark, data_dir).score()
    )


def fit_quality(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labels in ``data_dir``, holding out a quarter."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier on the labels in ``data_dir``, holding out a third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return ToxicityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def _is_quality_holdout() -> Column:
    return _in_fold(2, folds=4)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, folds=3)


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _score_holdout(
    spark: SparkSession, data_dir: str, is_holdout: Column, score: Column
) -> DataFrame:
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _compute_digests(
    texts: pa.Array, ids: pa.Array, decoded: pa.Array
) -> list[pa.Array]:
    """Return the token count, the SHA-256 of the ids as little-endian uint32, and the SHA-256 of the decoded text."""

    def sha256(contents: Iterable[bytes]) -> pa.Array:
        return pa.array(
            [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
        )

    packed = (
        row_ids.astype("<u4").tobytes()
        for row_ids in ids.to_numpy(zero_copy_only=False)
    )
    return [
        ids.value_lengths().cast(pa.int64()),
        sha256(packed),
        sha256(decoded.cast(pa.binary()).to_pylist()),
    ]
