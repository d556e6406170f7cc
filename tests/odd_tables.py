"""Small synthetic test tables with edge cases and deliberately invalid values.

The data is skewed: one card accounts for a third of the rows, and one transaction has many exact duplicates.
"""

import math
import random
from datetime import datetime, timedelta

from tests.made_up import (
    CSV_HEADER,
    CATEGORICAL_VALUES,
    line,
    make_raw_message,
    make_stored_payment,
    make_transaction,
    utc,
)

EDGE_CASE_VALUES = [
    *(
        {"amt": value}
        for value in (
            None,
            math.nan,
            math.inf,
            -math.inf,
            -1.0,
            -0.5,
            -40.0,
            0.0,
            10.0,
            500.0,
            1000.0,
        )
    ),
    *({"city_pop": value} for value in (None, -1, -7, 0)),
    *(
        {"category": value}
        for value in (
            None,
            "Fuel",
            "fuel ",
            "café",
            "\N{SHOPPING TROLLEY}",
            "ｆuel",
            "x" * 300,
        )
    ),
    *(
        {name: None}
        for name in (
            "cc_num",
            "cc_num",
            "trans_num",
            "trans_num",
            "gender",
            "state",
            "job",
            "lat",
        )
    ),
    {"merch_long": math.nan},
    {"lat": 95.0},
    {"lat": -0.2, "lon": 180.0},
    {"merchant": "Sample, Sample and Sons "},
    {"street": "long " * 5000},
]
EDGE_CASE_RAW_VALUES = [
    *({"is_fraud": value} for value in (None, -1, 2)),
    *(
        {"dob": value}
        for value in (None, "1990-02-30", "1990-1-1", "2030-01-01", "1500-03-01")
    ),
    *(
        {"trans_date_trans_time": value}
        for value in (
            None,
            "2024-02-30 10:00:00",
            "2024-05-01T10:00:00",
            "2024-05-01 24:00:00",
            "2024-03-10 02:30:00",
        )
    ),
]
MALFORMED_LINES = [
    "",
    CSV_HEADER,
    "12,2024-05-01 10:00:00,77",
    line("x7"),
    line(7.5),
    line(8, amt="n/a"),
    line(9) + ",more,",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    sent_transactions = _transactions(rng, 200, datetime(2024, 11, 25), days=10)
    return {
        "train_transactions": _transactions(
            rng, 300, datetime(2024, 2, 1), days=90, idx_step=31
        ),
        "test_transactions": _transactions(rng, 200, datetime(2024, 7, 1), days=30),
        "export_lines": _make_export_lines(rng),
        "topic_messages": _make_messages(rng, sent_transactions),
        "scored_transactions": _make_stored_payments(rng, sent_transactions),
        "evaluation_scores": _make_labelled_scores(rng),
        "events": [
            {"ts": None},
            *(
                {"ts": datetime(1969, 12, 31) + timedelta(minutes=n * 33.01)}
                for n in range(99)
            ),
        ],
    }


def _transactions(
    rng: random.Random, count: int, start: datetime, days: int, idx_step: int = 1
) -> list[dict]:
    rows = [
        make_transaction(
            (i - 10) * idx_step,
            trans_date_trans_time=str(
                start + timedelta(hours=5 * rng.randrange(days * 24 // 5))
            ),
            cc_num="busy" if rng.random() < 1 / 3 else f"00{rng.randrange(25)}",
            amt=round(rng.lognormvariate(4, 1.5), 2),
            merch_lat=rng.uniform(30, 32),
            is_fraud=int(rng.random() < 0.25),
            trans_num=f"t{min(i, count - 12)}",
            **{name: rng.choice(values) for name, values in CATEGORICAL_VALUES.items()},
        )
        for i in range(count)
    ]
    for row, overrides in zip(
        rng.sample(rows, len(rows)), EDGE_CASE_VALUES + EDGE_CASE_RAW_VALUES
    ):
        row.update(overrides)
    return rows


def _make_export_lines(rng: random.Random) -> list[dict]:
    lines = [
        line(**row) for row in _transactions(rng, 120, datetime(2025, 2, 20), days=20)
    ] + MALFORMED_LINES
    files = {
        "large.csv": lines[20:] + lines[30:34],
        "a+b é%20.csv": lines[:20],
        "only-header.csv": [],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, body in files.items()
        for line_no, text in enumerate([CSV_HEADER, *body], 1)
    ]


def _get_send_time_seconds(position: int) -> float:
    """Return a message's send time. Bursts of 40 messages start every 35 minutes and include tied timestamps."""
    return position // 40 * 2100 + position % 40 // 2 * 1.25


def _make_messages(rng: random.Random, sent_transactions: list[dict]) -> list[dict]:
    payloads = [line(**row) for row in sent_transactions] + [
        line(**row | {"amt": 77.0}) for row in sent_transactions[:9]
    ]
    payloads += [line(3, cc_num="busy")] * 60 + MALFORMED_LINES + [None]
    return [
        make_raw_message(
            position + 70_000 * (position // 90),
            _get_send_time_seconds(position),
            payload,
            rng.choice([0, 0, 0, 5]),
        )
        for position, payload in enumerate(payloads)
    ]


def _make_stored_payments(
    rng: random.Random, sent_transactions: list[dict]
) -> list[dict]:
    def make_payment(idx: int, second: float, **fields: object) -> dict:
        probability = rng.choice(
            [0.0, 0.299999, 0.3, 1.0, rng.random(), rng.random() / 4]
        )
        fields |= {
            "trans_date_trans_time": utc("2024-10-31 23:30:00")
            + timedelta(hours=3 * idx)
        }
        return make_stored_payment(
            idx,
            math.floor(second),
            probability,
            amt=round(rng.lognormvariate(5, 1.5), 2),
            **fields,
        )

    delays = [-1, 0, 3, 9, 60, 61, 400]
    rows = [
        make_payment(
            idx,
            _get_send_time_seconds(idx) + rng.choice(delays),
            trans_num=row["trans_num"],
            cc_num=row["cc_num"],
        )
        for idx, row in enumerate(sent_transactions[:170])
        if idx % 9
    ]
    rows += [
        make_payment(500 + idx, second)
        for idx, second in enumerate([-9000, -3601, -3600, 7200, 7201] * 3)
    ]
    for row, overrides in zip(rng.sample(rows, len(rows)), EDGE_CASE_VALUES):
        row.update(overrides)
    retried_rows = [row | {"fraud_probability": rng.random()} for row in rows[:20]]
    return rows + retried_rows + [rows[2]] * 80


def _make_labelled_scores(rng: random.Random) -> list[dict]:
    labels_by_split = {
        "train": [0, 0, 0, 1, None, -1],
        "test": [0, 0, 1],
        "no frauds": [0],
        "only frauds": [1],
        "bare": [None],
    }
    splits = rng.choices(list(labels_by_split), weights=[20, 10, 1, 1, 1], k=400)
    return [
        {
            "row_id": row_id,
            "data_split": split,
            "is_fraud": rng.choice(labels_by_split[split]),
            "fraud_probability": rng.choice(
                [0.0, 0.0, 0.3, 1.0, round(rng.random(), 1), rng.random()]
            ),
        }
        for row_id, split in enumerate(splits)
    ]
