"""Check reports against hand-calculated results on a small dataset.

The live model starts from odds of 3 for the ``web`` category and 1/3 for any other, then multiplies by 3 unless the
payment is the card's first. Its probabilities are therefore 0.25, 0.5, 0.75 or 0.9. The candidate always predicts 0.25.
"""

from math import inf, log, nan

import pandas as pd
import pytest
from swipewatch.model.saved import Model
from swipewatch.operators.losses import find_min_cost_thresholds
from swipewatch.schemas import MODEL_INPUT, MODEL_NODE
from tests.compare import collect_rows
from tests.made_up import (
    make_df,
    message,
    make_stored_payment,
    make_transaction,
    utc,
    write_data_folder,
)

LOG_3 = log(3)
JUNE = "2024-06-23 12:14:25"
JULY = "2024-07-01 00:00:00"


def make_model(*nodes):
    inputs = [(0, "tx_count_user", "", 0.0, 1.0), (1, "category", "web", 0.0, 1.0)]
    rows = [
        (tree, node, slot is None, slot or 0, 0.5, True, value)
        for tree, node, slot, value in nodes
    ]
    return Model(
        pd.DataFrame(inputs, columns=list(MODEL_INPUT)),
        pd.DataFrame(rows, columns=list(MODEL_NODE)),
    )


@pytest.fixture(scope="module")
def handful(spark, tmp_path_factory):
    category_tree = (1, 1, 1, 0.0), (1, 2, None, -LOG_3), (1, 3, None, LOG_3)
    history_tree = (2, 1, 0, 0.0), (2, 2, None, 0.0), (2, 3, None, LOG_3)
    labelled_scores = [(0, 0.0), (0, 0.9), (1, 1.0), (-1, 0.5)]
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("handful"),
        {
            "live": make_model(*category_tree, *history_tree),
            "candidate": make_model((1, 1, None, -LOG_3)),
        },
        train_transactions=[
            make_transaction(1, amt=10.0),
            make_transaction(2999, amt=30.0, category="web", is_fraud=1),
            make_transaction(3000, amt=50.0, category="travel", is_fraud=-1),
            make_transaction(
                5, amt=-1.0, dob="1972-02-30", cc_num=None, trans_num="t1"
            ),
        ],
        test_transactions=[
            make_transaction(1, amt=10.0),
            make_transaction(2, amt=20.0, trans_date_trans_time=JULY),
            make_transaction(3, amt=300.0, cc_num="B", category="web", is_fraud=1),
            make_transaction(4, amt=40.0, cc_num="C", gender="M", is_fraud=1),
        ],
        topic_messages=[
            message(1, 0.5, amt=10.0, is_fraud=1),
            message(2, 1, amt=20.0, category="web"),
            message(3, 10, amt=60.0, is_fraud=1),
        ],
        scored_transactions=[
            make_stored_payment(1, 0, 0.9, cc_num="A", amt=100.0),
            make_stored_payment(
                2,
                10,
                0.3,
                cc_num="A",
                amt=nan,
                lat=-0.1,
                lon=180.0,
                trans_date_trans_time=utc(JULY),
            ),
            make_stored_payment(3, 12, 0.1, cc_num="A", amt=8.0),
            make_stored_payment(4, 13, 0.2),
            make_stored_payment(5, -3601, 1.0, cc_num="A"),
        ],
        evaluation_scores=[
            {
                "row_id": row_id,
                "data_split": "test",
                "is_fraud": label,
                "fraud_probability": score,
            }
            for row_id, (label, score) in enumerate(labelled_scores)
        ],
    )


def test_min_cost_threshold_allows_no_alerts_and_has_zero_fraud_loss_at_full_recall(
    spark,
):
    columns = {
        "data_split": "string",
        "is_fraud": "int",
        "fraud_probability": "double",
        "amt": "double",
    }
    rows = [
        dict(zip(columns, row))
        for row in [("test", 0, 0.9, 50.0), ("test", 1, 0.5, 8.0)]
    ]
    thresholds_df = find_min_cost_thresholds(make_df(spark, columns, rows), [1, 100])
    assert sorted(collect_rows(thresholds_df)) == [
        ("test", 1.0, 0.5, 2, 0.0, 2.0),
        ("test", 100.0, inf, 0, 8.0, 8.0),
    ]
