import pytest

import corpus_pipeline
from swipewatch.llm.tables import TABLES, read_table
from tests.compare import collect_rows, collect_column
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_extra_columns


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, small_data, tmp_path):
    encoded_df = corpus_pipeline.run(spark, small_data, str(tmp_path))
    source_df = read_table(spark, small_data, "documents")
    stage_dfs = [
        source_df,
        *(
            spark.read.parquet(f"{tmp_path}/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    assert [df.dtypes for df in stage_dfs] == [source_df.dtypes] * 5
    raw, high_quality, non_toxic, deduplicated, decontaminated = (
        set(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )
    assert raw > high_quality > non_toxic > deduplicated > decontaminated

    labels_df = read_table(spark, small_data, "labels")

    def get_retention_rate(before, after, condition):
        ids = set(collect_column(labels_df.filter(condition), "doc_id"))
        return sum(doc_id in ids for doc_id, _ in after) / sum(
            doc_id in ids for doc_id, _ in before
        )

    assert get_retention_rate(raw, high_quality, "quality = 1") > 0.98
    assert get_retention_rate(raw, high_quality, "quality = 0") < 0.05
    assert get_retention_rate(high_quality, non_toxic, "toxic = 0") > 0.98
    assert get_retention_rate(high_quality, non_toxic, "toxic = 1") < 0.2
    assert len({text for _, text in deduplicated}) == len(deduplicated)
    items = [
        " ".join(text.split())
        for text in collect_column(read_table(spark, small_data, "benchmark"), "text")
    ]
    assert decontaminated == {
        row
        for row in deduplicated
        if not any(item in " ".join(row[1].split()) for item in items)
    }
    assert (
        set(
            collect_rows(
                encoded_df.filter("round_trips AND n_tokens > 0").select(
                    "doc_id", "text"
                )
            )
        )
        == decontaminated
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, tiny_data, name, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "no id")]
    ]
    docs_df = with_extra_columns(
        table(spark, TABLES["documents"], rows), "score digest component_id leaked"
    )
    output_df = stage(spark, docs_df, tiny_data)
    assert output_df.columns[: len(docs_df.columns)] == docs_df.columns
    expected_blank_doc_ids = {"quality": [], "near_duplicates": [0, 1, 2]}.get(
        name, [0, 1, 1, 2]
    )
    assert (
        sorted(doc_id for doc_id, *_ in collect_rows(output_df) if doc_id in (0, 1, 2))
        == expected_blank_doc_ids
    )
    assert stage(spark, docs_df.limit(0), tiny_data).isEmpty()
