import random
import re
from itertools import combinations, pairwise

import pytest

from swipewatch.llm import jaccard_join
from swipewatch.llm.components import connected_components
from swipewatch.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from swipewatch.llm.queries import near_duplicates
from swipewatch.llm.queries_sql import NEAR_DUPLICATES
from swipewatch.operators.lookup import BROADCAST_BYTES_SETTING
from tests.compare import assert_matches_sql, assert_same_rows, collect_column
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    table,
    with_extra_columns,
)


def get_shingles(text, size=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(texts, settings=JaccardSettings()):
    shingle_sets, roots = [
        get_shingles(text, settings.shingle_words) for text in texts
    ], list(range(len(texts)))
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_shingles and 100 * len(
            left_shingles & right_shingles
        ) >= settings.percent * len(left_shingles | right_shingles):
            merged_roots = {roots[left_id], roots[right_id]}
            roots = [
                min(merged_roots) if root in merged_roots else root for root in roots
            ]
    return [
        (doc_id, len(shingles), root)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def make_near_duplicate_texts(seed):
    """Derive texts from each other by small edits and truncations, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [prose((seed, length), length) for length in (6, 20, 45, 70, 90, 200)]
    for i in range(220):
        words = rng.choice(texts).split()
        truncated = " ".join(words[rng.choice([0, 0, 1, 3]) :] or words)
        texts.append(
            replace_words(
                truncated,
                [rng.randrange(len(words)) for _ in range(rng.randrange(3))],
                i,
            )
        )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("settings", "broadcast_bytes"),
    [
        (JaccardSettings(), 1 << 20),
        (JaccardSettings(shingle_words=2, percent=85, orders=2, bucket_texts=4), 0),
    ],
)
def test_clusters_match_brute_force(spark, configure, settings, broadcast_bytes):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    texts = make_near_duplicate_texts(settings.percent)
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)), settings)
    assert_same_rows(clusters_df, brute_force_clusters(texts, settings))


def test_returns_all_similar_pairs_of_distinct_texts_with_jaccard_scores(spark):
    texts = make_near_duplicate_texts("pairs")
    shingle_sets = {texts.index(text): get_shingles(text) for text in texts}
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a in shingle_sets
        for b in shingle_sets
    )
    expected = [pair for pair in pairs if pair[0] > pair[1] and pair[2] >= 0.8]
    assert_same_rows(similar_pairs(documents(spark, enumerate(texts))), expected)


def test_handles_edge_cases_short_texts_and_threshold_boundary(spark):
    words = prose(1, 105).split()
    boundary_texts = [
        " ".join(words[:104]),
        " ".join(words[:84]),
        prose(2, 105),
        " ".join(prose(2, 105).split()[:84]),
    ]
    texts = [
        *boundary_texts,
        "Two words",
        "two\x0bWORDS ",
        "Ö ö",
        "ö ö",
        "a b",
        "a b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_extra_columns(
        documents(spark, enumerate(texts)),
        "digest size root key n_shingles component_id",
    )
    expected = brute_force_clusters(texts)
    assert [root for *_, root in expected[:10]] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]
    assert_same_rows(near_duplicate_classes(docs_df), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 31])
def test_handles_duplicate_rows_and_null_ids(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    text, other_text = prose(1, 100), prose(2, 100)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, replace_words(text, [0])),
        (None, other_text),
        (9, None),
        (9, None),
        (10, None),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "digest stays rows")
    expected = [
        (5, 96, 5),
        (5, 96, 5),
        (None, 96, 5),
        (7, 96, 5),
        (None, 96, None),
        (9, 0, 9),
        (9, 0, 9),
        (10, 0, 10),
    ]
    assert_same_rows(near_duplicate_classes(docs_df), expected)
    deduplicated_rows = [(5, text), (None, other_text), (9, None), (10, None)]
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [(*row, "extra", "extra", "extra") for row in deduplicated_rows],
    )


def test_candidate_pairs_stay_bounded_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    original_links_among = jaccard_join._SelfJoin.links_among
    candidate_counts = []

    def spy_links_among(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_links_among(join, pairs_df)

    monkeypatch.setattr(jaccard_join._SelfJoin, "links_among", spy_links_among)
    near_duplicate_texts = [
        replace_words(prose("base", 150), [i % 150], i) for i in range(1500)
    ]
    templated_texts = [
        f"{prose('template', 100)} {prose(seed, 18)}" for seed in range(1500)
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(near_duplicate_texts + templated_texts))
    )
    assert sorted(collect_column(clusters_df, "component_id")) == [0] * 1500 + list(
        range(1500, 3000)
    )
    assert sum(candidate_counts) < 20 * 1500


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, small_data):
    assert_matches_sql(near_duplicates(spark, small_data), small_data, NEAR_DUPLICATES)


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    edges = [
        *pairwise(range(40)),
        *((99, leaf) for leaf in range(50, 60)),
        (70, 70),
        (None, 71),
        (1, 0),
    ]
    components_df = connected_components(
        table(spark, {"one": "bigint", "other": "bigint"}, edges)
    )
    assert_same_rows(
        components_df,
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 50) for node in [*range(51, 60), 99]),
        ],
    )
