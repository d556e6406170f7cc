"""Jobs that write to storage must be idempotent."""

from swipewatch.model.scoring import load_scorer
from swipewatch.plans.scoring import batch_score_transactions
from swipewatch.schemas import MESSAGE, STORED_PAYMENT
from swipewatch.sinks.scored_table import ScoredTable
from swipewatch.sources.tables import read_table
from tests.compare import assert_same_rows, collect_column
from tests.made_up import message, make_raw_message

# Transaction 2 is sent twice, the second time with a different amount.
SENT_MESSAGES = [
    message(1, 0),
    message(2, 1, amt=30.0),
    message(3, 2, trans_num="t2", amt=700.0),
    message(4, 3, trans_num=None),
    make_raw_message(5, 4, None),
]


def test_batch_scoring_stores_features_and_quarantines_invalid_rows(
    spark, odd_data, tmp_path
):
    batch_score_transactions(spark, odd_data, output=str(tmp_path))
    scored_df = ScoredTable(spark, f"{tmp_path}/scored").read()
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    input_ids = collect_column(read_table(spark, odd_data, "test_transactions"), "idx")

    assert sorted(
        collect_column(scored_df, "idx") + collect_column(quarantined_df, "idx")
    ) == sorted(input_ids)
    assert_same_rows(load_scorer(spark, odd_data).score(scored_df), scored_df)
