from pathlib import Path

import pytest

from swipewatch.operators.history import ARRIVAL_ORDER
from swipewatch.operators.messages import messages_from_lines
from swipewatch.plans.ingest import load_csv_folder, validate_training_files
from swipewatch.schemas import FILE_LINE, RAW_TRANSACTION, SchemaError, omit_columns
from swipewatch.sources.csv_files import read_lines
from swipewatch.sources.replay import BATCHES_SETTING, replay_table
from swipewatch.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import CSV_HEADER, make_df, line


def make_messages_df(spark, count):
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": f"line {line_no}"}
        for line_no in range(1, count + 2)
    ]
    return messages_from_lines(make_df(spark, FILE_LINE, lines).coalesce(1))


def collect_micro_batches(stream_df, checkpoint_dir: Path) -> list[list[tuple]]:
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sorted(collect_rows(batch_df)))
    )
    writer.option("checkpointLocation", str(checkpoint_dir)).trigger(
        availableNow=True
    ).start().awaitTermination()
    return batches


def test_line_order_is_preserved_when_file_is_split_across_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        "large.csv": [*(f"row {n}" for n in range(150)), *[""] * 500, "end"],
        "a+b 100%.csv": ["z", "", "a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join([CSV_HEADER, *lines]))

    messages_df = messages_from_lines(read_lines(spark, str(tmp_path))).drop("msg_key")
    assert_same_rows(
        messages_df,
        [
            (name, *indexed_line)
            for name, lines in files.items()
            for indexed_line in enumerate(lines)
        ],
    )


def test_loading_skips_headers_and_quarantines_invalid_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    invalid_dob_line = line(2, dob="unknown")
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "one.csv").write_text(
        "\r\n".join(
            [
                CSV_HEADER,
                line(1, merchant="A, B"),
                "",
                invalid_dob_line,
                CSV_HEADER,
                line(3),
            ]
        )
    )
    (exports_dir / "two.csv").write_text("\n".join([line(99), line(1, amt="n/a")]))
    (exports_dir / "bare.csv").write_text(CSV_HEADER)

    loaded_df = load_csv_folder(spark, str(exports_dir), f"{tmp_path}/out").select(
        "file_name", "idx", "merchant", "amt"
    )
    expected = [
        ("one.csv", 1, "A, B", 20.0),
        ("one.csv", 3, "Corner Shop", 20.0),
        ("two.csv", 1, "Corner Shop", None),
    ]
    assert_same_rows(loaded_df, expected)
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantined_df,
        [("one.csv", invalid_dob_line, "bad_dob"), ("one.csv", CSV_HEADER, "bad_idx")],
    )


def test_training_file_validation_fails_on_schema_mismatch(spark, tmp_path):
    invalid_schema = omit_columns(RAW_TRANSACTION, "job") | {"zip": "int"}
    make_df(spark, invalid_schema, []).write.parquet(
        table_path(str(tmp_path), "train_transactions")
    )
    with pytest.raises(
        SchemaError,
        match="zip should be string but is int; job should be string but is missing",
    ):
        validate_training_files(spark, str(tmp_path))


def test_replay_emits_each_message_once_in_arrival_order(
    spark, configure, odd_data, tmp_path
):
    configure(BATCHES_SETTING, 5)
    stream_df = replay_table(spark, odd_data, "topic_messages", str(tmp_path)).select(
        *ARRIVAL_ORDER.columns
    )
    batches = collect_micro_batches(stream_df, tmp_path / "checkpoint")
    static_df = read_table(spark, odd_data, "topic_messages").select(
        *ARRIVAL_ORDER.columns
    )
    assert len(batches) == 5
    assert sum(batches, []) == sorted(collect_rows(static_df))


def test_replay_respects_micro_batch_size_limit(spark, odd_data, tmp_path):
    stream_df = replay_table(
        spark, odd_data, "topic_messages", str(tmp_path), intake_limit=40
    )
    batches = collect_micro_batches(
        stream_df.select(*ARRIVAL_ORDER.columns), tmp_path / "checkpoint"
    )
    static_df = read_table(spark, odd_data, "topic_messages").select(
        *ARRIVAL_ORDER.columns
    )
    assert max(map(len, batches)) == 40
    assert sum(batches, []) == sorted(collect_rows(static_df))
