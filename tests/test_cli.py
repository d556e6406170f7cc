"""End-to-end tests of the CLI commands on two small CSV exports."""

import pytest

from swipewatch.cli import main
from swipewatch.cli.commands import TABLE_MONITORS, TOPIC_MONITORS
from swipewatch.sinks.scored_table import ScoredTable
from tests.compare import assert_matches_sql, get_reference_sql, collect_column
from tests.made_up import CSV_HEADER, line

PAYMENTS, FRAUDS = 120, 30


@pytest.fixture(scope="module")
def swipewatch(spark):
    return lambda arguments: main(arguments.split(), spark)


@pytest.fixture(scope="module")
def home(swipewatch, tmp_path_factory):
    """Train a model, publish and score the exports, and return the working directory."""
    work_dir = tmp_path_factory.mktemp("home")
    (work_dir / "exports").mkdir()
    lines = [
        line(idx, amt=900.0, is_fraud=1) if idx % 4 == 0 else line(idx)
        for idx in range(PAYMENTS)
    ]
    (work_dir / "exports" / "one.csv").write_text(
        "\n".join([CSV_HEADER, *lines[:70], "a line damaged for the test"])
    )
    (work_dir / "exports" / "two.csv").write_text("\n".join([CSV_HEADER, *lines[70:]]))

    input_args = f"--train {work_dir}/exports --test {work_dir}/exports/two.csv"
    swipewatch(
        f"train {input_args} --output {work_dir}/trained --trees 4 6 --max-depth 2 --learning-rate 0.5"
    )
    swipewatch(f"publish --exports {work_dir}/exports --topic {work_dir}/topic")
    path_args = f"--topic {work_dir}/topic --store {work_dir}/scored --checkpoint {work_dir}/scorer"
    swipewatch(f"score-stream {path_args} --models {work_dir}/trained/model --once")
    return work_dir


def test_loads_and_batch_scores_exports(spark, swipewatch, home, tmp_path):
    swipewatch(f"load --exports {home}/exports --output {tmp_path}/loaded")
    swipewatch(
        f"score-table --input {home}/exports --models {home}/trained/model --output {tmp_path}/batch"
    )
    assert spark.read.parquet(f"{tmp_path}/loaded/transactions").count() == PAYMENTS
    assert (
        sum(
            collect_column(
                ScoredTable(spark, f"{tmp_path}/batch/scored").read(),
                "fraud_prediction",
            )
        )
        == FRAUDS
    )


def test_catch_up_clean_and_monitor_commands(spark, swipewatch, home, tmp_path):
    topic_arg = f"--topic {home}/topic"
    models_arg = f"--models {home}/trained/model"
    swipewatch(
        f"catch-up {topic_arg} --table {tmp_path}/filled --quarantine {tmp_path}/quarantine {models_arg}"
    )
    swipewatch(f"clean --store {tmp_path}/filled --output {tmp_path}/cleaned")
    swipewatch(
        f"monitor {topic_arg} --store {tmp_path}/cleaned --output {tmp_path}/reports"
    )
    assert (
        collect_column(
            spark.read.parquet(f"{tmp_path}/reports/reconciliation"), "status"
        )
        == ["ok"] * PAYMENTS
    )
    assert collect_column(spark.read.parquet(f"{tmp_path}/reports/accuracy"), "tp") == [
        FRAUDS
    ]


@pytest.mark.parametrize(
    ("job", "figure", "expected"),
    [
        ("batch-audit", "sum(messages)", PAYMENTS + 1),
        ("counts-over-time", "sum(frauds)", FRAUDS),
        ("deadline", "count(*)", 0),
    ],
)
def test_monitors_stream_from_topic_table_or_both(
    spark, swipewatch, home, tmp_path, job, figure, expected
):
    swipewatch(
        f"watch {job} --topic {home}/topic --table {home}/scored --checkpoint {tmp_path} --once"
    )
    monitor = (TOPIC_MONITORS | TABLE_MONITORS)[job](spark, str(tmp_path))
    assert monitor.table.read().selectExpr(figure).first()[0] == expected


def test_compact_preserves_rows_and_lists_obsolete_directories(
    spark, swipewatch, home, tmp_path, capsys
):
    for write_id in "one", "two":
        ScoredTable(spark, str(tmp_path)).append(
            ScoredTable(spark, f"{home}/scored").read(), write_id
        )
    swipewatch(f"compact --table {tmp_path} --today 9999-01-01")
    assert [path.rpartition("=")[2] for path in capsys.readouterr().out.split()] == [
        "one",
        "two",
    ]
    assert ScoredTable(spark, str(tmp_path)).read().count() == 2 * PAYMENTS


def test_score_stream_writes_incrementally_by_default(
    spark, swipewatch, home, tmp_path
):
    (tmp_path / "export.csv").write_text(
        "\n".join([CSV_HEADER, *map(line, range(7000))])
    )
    swipewatch(f"publish --exports {tmp_path}/export.csv --topic {tmp_path}/topic")
    path_args = f"--topic {tmp_path}/topic --store {tmp_path}/scored --checkpoint {tmp_path}/scorer"
    swipewatch(f"score-stream {path_args} --models {home}/trained/model --once")
    batch_counts_df = (
        ScoredTable(spark, f"{tmp_path}/scored")
        .read()
        .groupBy("write_id")
        .count()
        .orderBy("write_id")
    )
    assert collect_column(batch_counts_df, "count") == [3000, 3000, 1000]


def test_runs_job_by_name(spark, swipewatch, odd_data, tmp_path):
    swipewatch(
        f"run validate_training_files --data-dir {odd_data} --output {tmp_path} --result {tmp_path}/result"
    )
    for subdir in "report", "result":
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{subdir}"),
            odd_data,
            get_reference_sql("validate_training_files"),
        )
    with pytest.raises(SystemExit, match="writes no tables of its own"):
        swipewatch(f"run confusion_matrix --data-dir {odd_data} --output {tmp_path}")


def test_score_stream_exits_without_writing_when_model_is_missing(swipewatch, tmp_path):
    path_args = f"--topic {tmp_path}/topic --store {tmp_path}/scored --checkpoint {tmp_path}/scorer"
    with pytest.raises(SystemExit, match="holds no model"):
        swipewatch(f"score-stream {path_args} --models {tmp_path}/absent")
    assert not list(tmp_path.iterdir())


def test_watch_reports_missing_required_option(swipewatch, tmp_path):
    with pytest.raises(SystemExit, match="quarantine needs --topic"):
        swipewatch(f"watch quarantine --checkpoint {tmp_path}")
