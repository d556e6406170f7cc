"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from swipewatch.operators.messages import messages_from_lines
from swipewatch.operators.pieces import PIECE_ROWS_SETTING
from swipewatch.operators.validation import valid_messages
from swipewatch.plans import dashboard, features, monitoring, scoring
from swipewatch.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_dashboard_query_uses_column_pruning_and_predicate_pushdown(
    spark, tiny_data, plan_of
):
    plan = plan_of(dashboard.flagged_amount_histogram(spark, tiny_data))
    assert (
        "ReadSchema: struct<amt:double,fraud_probability:double,inserted_at:timestamp>"
        in plan
    )
    assert "GreaterThanOrEqual(fraud_probability,0.3)" in plan
    assert (
        "GreaterThanOrEqual(inserted_at" in plan
        and "LessThanOrEqual(inserted_at" in plan
    )


def test_row_features_need_no_shuffle_or_python_udf(spark, tiny_data, plan_of):
    plan = plan_of(features.transaction_features(spark, tiny_data))
    assert "Exchange" not in plan and "Python" not in plan


def test_messages_from_contiguous_lines_need_no_shuffle(spark, tiny_data, plan_of):
    assert "Exchange" not in plan_of(
        messages_from_lines(read_table(spark, tiny_data, "export_lines"))
    )


def test_card_history_uses_single_shuffle_without_hot_keys(spark, tiny_data, plan_of):
    plan = plan_of(features.card_history_features(spark, tiny_data))
    assert (plan.count("Exchange"), plan.count("Window ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )


def test_csv_is_parsed_once_despite_downstream_filters(spark, tiny_data, plan_of):
    messages_df = valid_messages(read_table(spark, tiny_data, "topic_messages"))
    assert (
        plan_of(messages_df.filter("amt > 5 AND trans_num IS NOT NULL")).count(
            "from_csv"
        )
        == 1
    )


def test_rows_are_scored_once_and_only_alerts_are_explained(spark, tiny_data, plan_of):
    plan_nodes = re.findall(
        r"ArrowEvalPython|Filter .* >= 0\.3",
        plan_of(scoring.explain_alerts(spark, tiny_data)),
    )
    assert [node.split()[0] for node in plan_nodes] == [
        "ArrowEvalPython",
        "Filter",
        "ArrowEvalPython",
    ]


@pytest.mark.parametrize(
    "job",
    [
        features.card_history_features,
        features.stratified_folds,
        monitoring.scoring_latency,
        monitoring.topic_partition_health,
        monitoring.train_serve_skew,
    ],
)
def test_window_is_partitioned_by_chunk_rather_than_whole_group(
    spark, configure, tiny_data, plan_of, job
):
    configure(PIECE_ROWS_SETTING, 10)
    plan = plan_of(job(spark, tiny_data))
    shuffle_below_last_window = re.search(
        r"Window \[.*?(Exchange [^\n]*)", plan, re.DOTALL
    )[1]
    assert "_piece" in shuffle_below_last_window
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
