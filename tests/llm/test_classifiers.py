"""Tests for the quality and toxicity classifiers. The low-quality texts and "insults" are synthetic nonsense."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipewatch.llm import queries
from swipewatch.llm.quality import QualityClassifier, QualitySettings
from swipewatch.llm.sampling import labelled_sample, sample_texts
from swipewatch.llm.tables import TABLES, read_table
from swipewatch.llm.toxicity import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    Terms,
    ToxicityClassifier,
    ToxicitySettings,
)
from tests.compare import assert_same_rows, collect_rows, collect_column
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_extra_columns,
)

INSULTS = [f"zorgl{suffix}" for suffix in ("ub", "ax", "ing", "er", "oid", "ish")]


def to_uppercase_with_exclamations(text):
    return " ".join(f"{word.upper()}!!" for word in text.split())


def make_toxic_text(seed, insult):
    return f"{prose(seed, 50)} {insult} {prose(-seed, 10 + seed % 41)}"


def make_example_text(doc_id):
    text = (
        make_toxic_text(doc_id, INSULTS[doc_id % 6])
        if doc_id % 5 == 0
        else prose(doc_id, 61 + doc_id % 41)
    )
    return to_uppercase_with_exclamations(text) if doc_id % 4 == 0 else text


def scores(classifier, spark, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", classifier.score())
    return [score for _, score in sorted(collect_rows(scored_df))]


@pytest.fixture(scope="module")
def lessons(spark):
    docs = [
        *((doc_id, make_example_text(doc_id)) for doc_id in range(300)),
        (1, make_example_text(1)),
        (300, None),
        (None, "no id"),
    ]
    labels = [
        (doc_id, int(doc_id % 4 > 0), int(doc_id % 5 == 0))
        for doc_id in [*range(302), 7]
    ]
    labels += [(None, 1, 1), (3, None, None), (6, -1, 2)]
    training_dfs = documents(spark, docs), table(spark, TABLES["labels"], labels)
    return [with_extra_columns(df, "label shard") for df in training_dfs]


@pytest.fixture(scope="module")
def quality(lessons):
    return QualityClassifier.fit(*lessons, settings=QualitySettings(shard_rows=100))


@pytest.fixture(scope="module")
def toxicity(lessons):
    return ToxicityClassifier.fit(*lessons)


def test_quality_score_uses_full_text(spark, quality):
    texts = [
        prose("a", 60),
        to_uppercase_with_exclamations("never seen " * 20),
        f"{prose('a', 2000)} {to_uppercase_with_exclamations(prose('b', 30_000))}",
    ]
    good_score, junk_score, mostly_junk_score = scores(quality, spark, texts)
    assert good_score > 0.9
    assert max(junk_score, mostly_junk_score) < 0.1


def test_l1_penalty_produces_sparse_weights(lessons, quality):
    sparse_model = QualityClassifier.fit(*lessons, settings=QualitySettings(l1=0.5))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(quality.weights) / 10
    )


def test_weights_do_not_depend_on_partitioning(lessons, quality):
    refitted_model = QualityClassifier.fit(
        *(df.repartition(7) for df in lessons), settings=QualitySettings(shard_rows=100)
    )
    assert np.allclose(refitted_model.weights, quality.weights)


def test_detects_single_insult_anywhere_in_long_text(spark, toxicity):
    words = prose("long", 20_000).split()
    toxic_texts = [
        " ".join([*words[:position], "ZORGLUB,", *words[position:]])
        for position in (0, 31, 32, 9_999, 20_000)
    ]
    clean_score, *toxic_scores = scores(
        toxicity, spark, [" ".join(words), *toxic_texts]
    )
    assert clean_score < 0.3
    assert min(toxic_scores) > 0.7


def test_detects_unseen_insult_variant_from_character_features(spark, toxicity):
    known_stem_score, unknown_stem_score = scores(
        toxicity,
        spark,
        [make_toxic_text(901, "zorglesque"), make_toxic_text(901, "quantesque")],
    )
    assert known_stem_score > 0.7 > unknown_stem_score


def test_detects_rare_insults_when_common_terms_fill_vocabulary(spark, lessons):
    small_vocab_model = ToxicityClassifier.fit(
        *lessons, settings=ToxicitySettings(max_terms=3)
    )
    clean_score, *toxic_scores = scores(
        small_vocab_model,
        spark,
        [prose("new", 80), *(make_toxic_text(902, insult) for insult in INSULTS)],
    )
    assert min(toxic_scores) > 0.7
    assert clean_score < 0.3


@pytest.mark.parametrize(
    "length", [1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + WINDOW_STRIDE, 500]
)
def test_windows_overlap_and_cover_every_word(length):
    windows, text_indices = Terms(
        pa.array(["", " ".join(f"w{i}" for i in range(length))])
    ).windows()
    assert set(text_indices) == {1}
    assert set(windows.ravel()) - {-1} == set(range(length))
    assert (
        windows[:-1, WINDOW_STRIDE:] == windows[1:, : WINDOW_WORDS - WINDOW_STRIDE]
    ).all()


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_scores_do_not_depend_on_row_order(spark, request, name):
    classifier = request.getfixturevalue(name)
    texts = [*EDGE_CASE_TEXTS, "one", "one", prose(1, 9)]
    baseline_scores = scores(classifier, spark, texts)
    assert baseline_scores[:3] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in baseline_scores)
    assert scores(classifier, spark, texts[::-1])[::-1] == pytest.approx(
        baseline_scores, abs=1e-5
    )
    assert scores(classifier, spark, []) == []


def test_filters_leave_retained_rows_unchanged(spark, quality, toxicity):
    good_row = (1, prose("x", 70))
    junk_row = (2, to_uppercase_with_exclamations(prose("y", 70)))
    toxic_row = (None, make_toxic_text(77, "zorglax"))
    docs_df = with_extra_columns(
        documents(spark, [good_row, good_row, junk_row, toxic_row, (4, None)]), "score"
    )
    assert_same_rows(
        quality.keep_good(docs_df, 0.7),
        [(*row, "extra") for row in (good_row, good_row, toxic_row)],
    )
    assert_same_rows(
        toxicity.drop_toxic(docs_df, 0.7),
        [(*row, "extra") for row in (good_row, good_row, junk_row, (4, None))],
    )


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_empty_training_set_gives_neutral_score(spark, classifier):
    untrained_model = classifier.fit(
        documents(spark, []), table(spark, TABLES["labels"], [])
    )
    assert scores(untrained_model, spark, ["some words", None]) == [0.5, 0]


def test_samples_respect_row_and_byte_limits(lessons):
    sample_df = labelled_sample(*lessons, "toxic", max_rows=40)
    assert 37 <= sample_df.count() <= 40
    byte_sizes = [
        len(text.encode())
        for text in collect_column(
            sample_texts(sample_df, ["doc_id"], "text", 30, 5000), "text"
        )
    ]
    assert 4000 < sum(byte_sizes) <= 5000


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, medium_data, tmp_path, job, label, folds, fold
):
    labels_df = read_table(spark, medium_data, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    flipped_labels_df = labels_df.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    scored_pdf = job(spark, str(tmp_path)).toArrow().to_pandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    assert list(scored_pdf.predicted) == list(scored_pdf.score >= 0.7)
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        labels_df.toArrow().to_pandas()
    )
    if label == "toxic":
        # Low-quality texts derived from toxic ones keep the toxic label but often contain no toxic words.
        held_out_pdf = held_out_pdf[held_out_pdf.quality == 1]
    assert (held_out_pdf.predicted == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() > 0.95
