"""Check that sketch-based estimates are within their stated error bounds of the exact results."""

import numpy as np
import pytest

from swipewatch.operators import sketches
from swipewatch.plans import estimates
from swipewatch.sources.tables_sql import STORE
from tests.compare import collect_rows, run_sql


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(value, values, quantile):
    values = np.array(values)
    max_rank_error = len(values) / sketches.QUANTILE_ACCURACY + 1
    assert value in values
    assert (
        (values < value).sum() - max_rank_error
        <= quantile * len(values)
        <= (values <= value).sum() + max_rank_error
    )


def test_alert_budget_thresholds(spark, data_dir):
    scores = run_sql(data_dir, STORE)["fraud_probability"].to_pylist()
    actual = collect_rows(estimates.approx_alert_budget_thresholds(spark, data_dir))
    assert [row[0] for row in actual] == ([5, 10, 20, 50, 100] if scores else [])
    for budget, transaction_count, threshold in actual:
        assert transaction_count == len(scores)
        assert_is_quantile(threshold, scores, 1 - budget / 1000)


def test_amount_quantiles(spark, data_dir):
    exact_sql = f"SELECT category, fraud_prediction, list(amt) FROM ({STORE}) WHERE isfinite(amt) GROUP BY ALL"
    groups = {
        (category, prediction): amounts
        for category, prediction, amounts in collect_rows(run_sql(data_dir, exact_sql))
    }
    actual = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert len({row[:3] for row in actual}) == len(actual) == 6 * len(groups)
    for category, prediction, percentile, transaction_count, amount in actual:
        assert transaction_count == len(groups[category, prediction])
        assert_is_quantile(amount, groups[category, prediction], percentile / 100)


def test_active_cards(spark, data_dir):
    exact_sql = f"""
    SELECT period, count(*), count(DISTINCT cc_num), count(DISTINCT cc_num) FILTER (fraud_prediction = 1),
           count(DISTINCT trans_num)
    FROM (SELECT *, trans_date_trans_time::VARCHAR AS paid, unnest([paid[:10], paid[:7], 'all']) AS period
          FROM ({STORE}))
    GROUP BY 1
    """
    expected = sorted(collect_rows(run_sql(data_dir, exact_sql)))
    actual = sorted(collect_rows(estimates.approx_active_cards(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_approx_precision_recall_curve_is_exact_at_its_thresholds(spark, data_dir):
    scores = run_sql(
        data_dir, "FROM evaluation_scores WHERE is_fraud IN (0, 1)"
    ).to_pandas()
    splits = {
        name: rows for name, rows in scores.groupby("data_split") if rows.is_fraud.any()
    }
    actual = sorted(
        collect_rows(estimates.approx_precision_recall_curve(spark, data_dir))
    )
    assert [row[:2] for row in actual] == [
        (name, percent) for name in splits for percent in range(1, 101)
    ]
    for name, percent, threshold, precision, recall in actual:
        is_fraud = splits[name].is_fraud.to_numpy() == 1
        score = splits[name].fraud_probability.to_numpy()
        assert_is_quantile(threshold, score[is_fraud], 1 - percent / 100)
        assert precision == pytest.approx(is_fraud[score >= threshold].mean())
        assert recall == pytest.approx((score[is_fraud] >= threshold).mean())


def test_exceeding_max_curve_points_raises_instead_of_truncating(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(sketches, "MAX_CURVE_POINTS", 150)
    with pytest.raises(ValueError, match="exact curve"):
        estimates.approx_precision_recall_curve(spark, odd_data)
