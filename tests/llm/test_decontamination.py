import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swipewatch.llm.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    MISMATCH_SCORE,
    align_locally,
)
from swipewatch.llm.decontamination import drop_leaks, find_leaks, mark_leaks
from swipewatch.llm.queries import benchmark_leaks
from swipewatch.llm.tables import TABLES, read_table
from swipewatch.operators.lookup import BROADCAST_BYTES_SETTING
from tests.compare import assert_same_rows, collect_rows, collect_column
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    table,
    with_extra_columns,
)

ITEM = prose("item", 40)
LONG_ITEM = prose("long item", 500)
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def make_benchmark_df(spark, rows):
    return table(spark, TABLES["benchmark"], rows)


def best_alignment_score(query, target):
    prev_row, best_score = [0] * (len(target) + 1), 0
    for query_word in query:
        row = [0]
        for j, target_word in enumerate(target):
            diagonal = prev_row[j] + (
                MATCH_SCORE if query_word == target_word else MISMATCH_SCORE
            )
            row.append(
                max(0, diagonal, prev_row[j + 1] + GAP_SCORE, row[-1] + GAP_SCORE)
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=4))
def test_local_alignment_matches_reference_smith_waterman(pairs):
    packed = (
        pa.array([struct.pack(f"<{len(words)}I", *words) for words in sequences])
        for sequences in zip(*pairs)
    )
    for (query, target), alignment in zip(pairs, align_locally(*packed).to_pylist()):
        assert alignment["points"] == best_alignment_score(query, target)
        assert alignment["points"] == best_alignment_score(
            query, target[alignment["first"] : alignment["end"]]
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_exact_and_fuzzy_matches_but_not_incidental_overlaps(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    words = ITEM.split()
    texts = [
        f"{prose(0, 30_000)} {ITEM}",
        f"{prose(1, 240)} “{',\n'.join(words).upper()}” {prose(2, 300)}",
        replace_words(ITEM, range(4, 36, 5)),
        " ".join([*words[:10], "two", "more", *words[10:30], *words[32:]]),
        " ".join(LONG_ITEM.split()[300:320]),
        " ".join(words[:6]),
        " ".join(reversed(words)),
        *EDGE_CASE_TEXTS,
    ]
    items = [(1, ITEM), (1, ITEM), (2, LONG_ITEM), (3, None), (4, ""), (5, words[0])]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    expected = [
        (0, 1, 1.0, 30_000, 30_040),
        (1, 1, 1.0, 240, 280),
        (2, 1, (2 * 33 - 7) / 80, 0, 40),
        (3, 1, (2 * 38 - 4) / 80, 0, 40),
        (4, 2, 20 / 64, 0, 20),
    ]
    assert_same_rows(leaks_df, expected)


def test_finds_items_despite_frequent_phrases_and_many_copies(spark):
    shared_prefix = prose("formula", 5)
    items = [
        (0, ITEM),
        *(
            (item_id, f"{shared_prefix} {prose(('own', item_id), 15)}")
            for item_id in range(1, 150)
        ),
    ]
    texts = [f"{prose(seed, 5)} {ITEM} " * 40 for seed in range(300)]
    texts += [f"{shared_prefix} {prose('other', 15)}", items[9][1]]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [*((doc_id, 0) for doc_id in range(300)), (301, 9)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_text_shared_by_many_items_matches_each_item(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    # The benchmark items and their edited copies are synthetic.
    items = [
        (item_id, f"{ITEM} {prose(('own', item_id), 10)}") for item_id in range(150)
    ]
    template = prose("template", 40)
    items += [
        (item_id, replace_words(template, [20], item_id)) for item_id in range(150, 251)
    ]
    texts = [
        replace_words(items[7][1], range(40, 50)),
        f"{prose(1, 9)} {ITEM}",
        template,
        " ".join(ITEM.split()[:6]),
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    expected = [
        *((0, item_id, 40 / 50, 0, 40) for item_id in range(150)),
        *((1, item_id, 40 / 50, 9, 49) for item_id in range(150)),
        *((2, item_id, (2 * 39 - 1) / 80, 0, 40) for item_id in range(150, 251)),
    ]
    assert leaks_df.count() == len(expected)
    assert_same_rows(leaks_df, expected)


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    clean_rows = [(1, prose(1, 50)), (None, prose(2, 50)), (2, None)]
    docs_df = with_extra_columns(
        documents(spark, [(1, ITEM), (1, ITEM), (None, ITEM), *clean_rows]),
        "digest leaked item_id",
    )
    benchmark_df = with_extra_columns(
        make_benchmark_df(spark, [(8, ITEM), (7, ITEM)]), "doc_id seeds"
    )
    expected = [(doc_id, True, 2, 1.0, 7) for doc_id in (1, 1, None)]
    assert_same_rows(
        mark_leaks(docs_df, benchmark_df),
        expected + [(doc_id, False, 0, 0.0, None) for doc_id, _ in clean_rows],
    )
    assert_same_rows(
        drop_leaks(docs_df, benchmark_df),
        [(*row, "extra", "extra", "extra") for row in clean_rows],
    )


def test_handles_empty_tables(spark):
    assert mark_leaks(
        documents(spark, []), make_benchmark_df(spark, [(None, ITEM)])
    ).isEmpty()
    assert collect_rows(
        drop_leaks(documents(spark, [(1, ITEM)]), make_benchmark_df(spark, []))
    ) == [(1, ITEM)]


def test_job_flags_documents_containing_benchmark_items(spark, small_data):
    items = [
        " ".join(text.split())
        for text in collect_column(read_table(spark, small_data, "benchmark"), "text")
    ]
    docs = collect_rows(
        read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, any(item in " ".join(text.split()) for item in items))
        for doc_id, text in docs
    ]
    assert any(is_leak for _, is_leak in expected)
    assert_same_rows(
        benchmark_leaks(spark, small_data).select("doc_id", "contaminated"), expected
    )
