import pytest

from swipewatch.llm.__main__ import main
from swipewatch.llm.tables import TABLES
from tests.compare import assert_same_rows
from tests.llm.made_up import table


def test_job_writes_output(spark, tmp_path):
    table(spark, TABLES["documents"], [(1, "Hello world"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "document_token_counts",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/counts",
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/counts"), [(1, 11, 2, False), (2, 0, 0, False)]
    )


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["translate", "--data", "in", "--output", "out"])
    assert "invalid choice" in capsys.readouterr().err
