"""Factories for synthetic test rows and models. All people, cards, addresses and merchants are fictional."""

import csv
import io
import random
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, date, datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch import schemas
from swipewatch.model.saved import Model
from swipewatch.sources.tables import TABLES, table_path

MIDNIGHT = datetime(2025, 4, 8, tzinfo=UTC)
ALL_TABLES = TABLES | {"events": {"ts": "timestamp_ntz"}}

CATEGORICAL_VALUES = {
    "gender": ("F", "M"),
    "category": ("fuel", "travel", "web"),
    "state": ("QA", "XS"),
    "job": ("Baker", "Pilot, river"),
}
# Plausible (mean, standard deviation) for each numeric feature.
NUMERIC_FEATURE_SCALES = {
    "age": (45, 20),
    "hour": (12, 7),
    "day_of_week": (3, 2),
    "is_night": (0.3, 0.5),
    "is_weekend": (0.3, 0.5),
    "log_amt": (4, 1.5),
    "log_city_pop": (8, 2),
    "log_distance": (3, 1),
    "tx_count_user": (3, 3),
    "amt_mean_user": (150, 120),
}

_DEFAULT_TRANSACTION = {
    "idx": 0,
    "trans_date_trans_time": "2024-06-23 12:14:25",
    "cc_num": "0099000000000001",
    "merchant": "Corner Shop",
    "category": "fuel",
    "amt": 20.0,
    "first_name": "Test",
    "last_name": "Holder",
    "gender": "F",
    "street": "1 Sample Way",
    "city": "Sampleton",
    "state": "XS",
    "zip": "01234",
    "lat": 30.5,
    "lon": -90.25,
    "city_pop": 1000,
    "job": "Baker",
    "dob": "1972-03-19",
    "trans_num": "t0",
    "unix_time": 1719144865,
    "merch_lat": 30.6,
    "merch_long": -90.3,
    "is_fraud": 0,
}
CSV_HEADER = ",".join(["", *list(_DEFAULT_TRANSACTION)[1:]])


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_transaction(idx: object = 0, **changes: object) -> dict:
    """Build a raw transaction from valid defaults, overridden by ``changes``."""
    return _DEFAULT_TRANSACTION | {"idx": idx, "trans_num": f"t{idx}"} | changes


def line(idx: object = 0, **changes: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        make_transaction(idx, **changes).values()
    )
    return buffer.getvalue()


def make_raw_message(
    offset: int, second: float, payload: str | None, partition: int = 0
) -> dict:
    """Build a topic message sent ``second`` seconds after ``MIDNIGHT``."""
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "sent_at": timestamp_at(second),
        "msg_key": f"key-{offset}".encode(),
        "msg_value": None if payload is None else payload.encode(),
    }


def message(offset: int, second: float, partition: int = 0, **changes: object) -> dict:
    return make_raw_message(
        offset, second, line(**{"idx": offset} | changes), partition
    )


def make_stored_payment(
    idx: int = 0, second: float = 0, probability: float = 0.1, **changes: object
) -> dict:
    """Build a scored payment inserted ``second`` seconds after ``MIDNIGHT``."""
    typed_fields = {
        "trans_date_trans_time": utc("2024-06-23 12:14:25"),
        "dob": date(1972, 3, 19),
    }
    return (
        make_transaction(idx)
        | typed_fields
        | {"fraud_probability": probability, "inserted_at": timestamp_at(second)}
        | changes
    )


def make_df(
    spark: SparkSession, columns: schemas.Columns, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with only the declared columns, filling missing fields with null."""
    schema = StructType.fromDDL(schemas.ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_data_folder(
    spark: SparkSession,
    data_dir: object,
    models: Mapping[str, Model] | None = None,
    **tables: Iterable[Mapping],
) -> str:
    """Write all tables as Parquet and return the directory. Defaults to two random models; omitted tables are empty."""
    models = models or {
        "live": make_random_model(seed=1, trees=8),
        "candidate": make_random_model(seed=2, trees=4),
    }
    for table, attr in ("model_inputs", "inputs"), ("model_nodes", "nodes"):
        model_dfs = (
            getattr(model, attr).assign(model_name=name)
            for name, model in models.items()
        )
        tables[table] = pd.concat(model_dfs).to_dict("records")
    for name, columns in ALL_TABLES.items():
        make_df(spark, columns, tables.get(name, ())).repartition(2).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def make_random_model(seed: int, trees: int, depth: int = 5) -> Model:
    """Build a model of unbalanced trees over shuffled input slots.

    The first tree is a single leaf, and some categorical splits send every row to the same child.
    """
    rng = random.Random(seed)
    inputs = [
        (name, "", float(mean), float(stddev))
        for name, (mean, stddev) in NUMERIC_FEATURE_SCALES.items()
    ]
    inputs += [
        (name, value, 0.0, 1.0)
        for name, values in CATEGORICAL_VALUES.items()
        for value in values
    ]
    rng.shuffle(inputs)

    def generate_nodes(tree: int, node_no: int) -> Iterator[tuple]:
        is_leaf = (
            tree == 1 or node_no >= 2 ** depth or (node_no > 3 and rng.random() < 0.25)
        )
        slot = rng.randrange(len(inputs))
        is_numeric = inputs[slot][0] in NUMERIC_FEATURE_SCALES
        threshold = (
            rng.uniform(-1, 1)
            if is_numeric
            else rng.choice([0.5, 0.5, 0.5, 1.0, 0.0, 1.5])
        )
        yield tree, node_no, is_leaf, slot, threshold, rng.random() < 0.5, rng.uniform(
            -1.2, 0.8
        )
        if not is_leaf:
            yield from generate_nodes(tree, 2 * node_no)
            yield from generate_nodes(tree, 2 * node_no + 1)

    return Model(
        pd.DataFrame(
            [(slot, *input_spec) for slot, input_spec in enumerate(inputs)],
            columns=list(schemas.MODEL_INPUT),
        ),
        pd.DataFrame(
            [node for tree in range(trees) for node in generate_nodes(tree + 1, 1)],
            columns=list(schemas.MODEL_NODE),
        ),
    )


def make_random_features(seed: int, count: int) -> list[dict]:
    """Generate labelled feature rows, some with nulls and unseen categories.

    Large payments made at night or in the ``web`` category are usually labelled as fraud.
    """
    rng = random.Random(seed)
    rows = []
    for idx in range(count):
        row = {
            name: round(rng.gauss(mean, stddev))
            for name, (mean, stddev) in NUMERIC_FEATURE_SCALES.items()
        }
        row |= {
            name: rng.choice([*values, *values, "unseen"])
            for name, values in CATEGORICAL_VALUES.items()
        }
        is_high_risk = row["log_amt"] >= 5 and (
            row["is_night"] >= 1 or row["category"] == "web"
        )
        label = int(rng.random() < (0.9 if is_high_risk else 0.03))
        nulls = dict.fromkeys(name for name in row if rng.random() < 0.05)
        rows.append(row | nulls | {"idx": idx, "is_fraud": label})
    return rows


def make_features_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    feature_columns = {name: schemas.SCORED_PAYMENT[name] for name in schemas.FEATURES}
    return make_df(
        spark, {"idx": "bigint"} | feature_columns | {"is_fraud": "int"}, rows
    )
