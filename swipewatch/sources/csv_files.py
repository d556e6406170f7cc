"""Readers for directories of CSV exports. Spark splits large files across tasks, as with any text file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.operators.parsing import parse_payloads

# With a Unicode noncharacter as the delimiter and quoting disabled, Spark's CSV format handles headers without
# splitting lines. The resulting warning that the header does not match the single-column schema is harmless.
WHOLE_LINE_OPTIONS = {"header": True, "sep": chr(0xFFFF), "quote": ""}

# The lower 33 bits of monotonically_increasing_id hold the row number within a task.
_IDS_PER_TASK = 2**33


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines in ``folder`` as ``FILE_LINE`` rows. ``line_no`` increases within a file but has gaps."""
    # A split's line count is less than twice its size in bytes, so line numbers cannot overlap across splits.
    line_no = (
        2 * F.col("_metadata.file_block_start")
        + F.monotonically_increasing_id() % _IDS_PER_TASK
    )
    return spark.read.text(folder).select(
        _file_name().alias("file_name"),
        line_no.alias("line_no"),
        F.col("value").alias("line_text"),
    )


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each non-empty data line into the declared fields, plus ``file_name`` and the raw line as ``payload``.

    Multi-part exports are stored in ``file_name=<name>`` subdirectories, with a header in each part.
    """
    lines_df = (
        spark.read.schema("payload string, file_name string")
        .options(**WHOLE_LINE_OPTIONS)
        .csv(folder)
    )
    return parse_payloads(
        lines_df.select(
            F.coalesce("file_name", _file_name()).alias("file_name"), "payload"
        )
    )


def _file_name() -> Column:
    """Decode Spark's URI-encoded file name, preserving plus signs instead of decoding them as spaces."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
