"""Which rows can be scored. A row is *valid* if it has an idx, a real time and a real birth date.

Checking adds ``paid_at``, ``born_on`` and a ``reason``, which is null for a valid row. ``accepted`` and
``rejected`` then take the two sides of the checked rows.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.columns import built_once, explode_records
from swipewatch.functions.geo import is_valid_position
from swipewatch.functions.numbers import finite
from swipewatch.functions.scores import is_labelled
from swipewatch.functions.times import parse_date, parse_time, utc_date
from swipewatch.operators.features import HOME, PLACE_OF_PAYMENT
from swipewatch.operators.parsing import parse_messages
from swipewatch.schemas import CATEGORICAL_FEATURES


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """Check rows that hold the raw fields."""
    return transactions.select("*", _parse_time_columns()).withColumn(
        "reason", _rejection_reason()
    )


def validate_messages(messages: DataFrame, also_needed: str | None = None) -> DataFrame:
    """Parse and check messages, also for the field ``also_needed``. Only rejected ones keep their ``payload``."""
    reason = F.when(F.coalesce("payload", F.lit("")) == "", "no_payload").otherwise(
        _rejection_reason()
    )
    if also_needed:
        reason = F.coalesce(reason, F.when(F.isnull(also_needed), f"no_{also_needed}"))
    checked = (
        parse_messages(messages)
        .select("*", _parse_time_columns())
        .withColumn("reason", reason)
    )
    return checked.withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )


def get_valid_rows(checked: DataFrame, lacking: str | None = None) -> DataFrame:
    """The valid rows, with time and birth date typed; also those that were rejected only for ``lacking`` a field."""
    is_valid = (
        F.isnull("reason") | (F.col("reason") == f"no_{lacking}")
        if lacking
        else F.isnull("reason")
    )
    typed = {"trans_date_trans_time": F.col("paid_at"), "dob": F.col("born_on")}
    return (
        checked.filter(is_valid)
        .withColumns(typed)
        .drop("paid_at", "born_on", "reason", "payload")
    )


def get_rejected_rows(checked: DataFrame) -> DataFrame:
    """The other rows as they came, with their ``reason``."""
    return checked.filter(F.isnotnull("reason")).drop("paid_at", "born_on")


def valid_transactions(transactions: DataFrame) -> DataFrame:
    """The valid raw rows, typed, for a job that has no use for the others."""
    return get_valid_rows(validate_transactions(transactions))


def valid_messages(messages: DataFrame) -> DataFrame:
    """The valid messages, parsed and typed, for a job that has no use for the others."""
    return get_valid_rows(validate_messages(messages))


def get_rejected_training_rows(transactions: DataFrame) -> DataFrame:
    """The raw rows that are invalid or have no label, with their ``reason``."""
    checked = validate_transactions(transactions)
    return get_rejected_rows(
        checked.withColumn(
            "reason", F.coalesce("reason", F.when(~is_labelled(), "no_label"))
        )
    )


def count_quality_failures(transactions: DataFrame) -> DataFrame:
    """A row per flaw that breaks or distorts a feature, with its ``failed_rows`` among the ``total_rows``."""
    flaws = _quality_failure_conditions()
    total_rows = F.count("*").alias("total_rows")
    counts = validate_transactions(transactions).agg(
        total_rows, *(F.count_if(flaws[name]).alias(name) for name in flaws)
    )
    repeats = transactions.groupBy("trans_num").agg(
        total_rows, F.count("trans_num").alias("numbered")
    )
    repeated = repeats.agg(
        F.lit("repeated").alias("check_name"),
        F.coalesce(F.sum(F.greatest(F.col("numbered") - 1, F.lit(0))), F.lit(0)).alias(
            "failed_rows"
        ),
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
    )
    per_flaw = explode_records(
        {"check_name": F.lit(name), "failed_rows": name} for name in flaws
    )
    return counts.select(per_flaw, "total_rows").unionByName(repeated)


@built_once
def _parse_time_columns() -> Column:
    # As a generator each text is parsed once; as a projection it would be parsed again in every filter.
    return explode_records(
        [{"paid_at": parse_time("trans_date_trans_time"), "born_on": parse_date("dob")}]
    )


@built_once
def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("idx"), "bad_idx")
        .when(F.isnull("paid_at"), "bad_time")
        .when(F.isnull("born_on"), "bad_dob")
    )


@built_once
def _quality_failure_conditions() -> dict[str, Column]:
    return {
        "bad_time": F.isnull("paid_at"),
        "bad_dob": F.isnull("born_on"),
        "bad_label": ~is_labelled(),
        "born_later": F.col("born_on") > utc_date("paid_at"),
        "no_card": F.isnull("cc_num"),
        "bad_amount": F.isnull(F.log1p(finite("amt"))),
        "bad_population": F.isnull(F.log1p("city_pop")),
        "no_position": ~(is_valid_position(HOME) & is_valid_position(PLACE_OF_PAYMENT)),
        "no_category": reduce(or_, map(F.isnull, CATEGORICAL_FEATURES)),
    }
