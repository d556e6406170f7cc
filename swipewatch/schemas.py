"""Schemas (column names and SQL types) shared between jobs. Types are declared, never inferred."""

from collections.abc import Mapping

Columns = Mapping[str, str]


class SchemaError(ValueError):
    """Raised when a table is missing a declared column or a column has the wrong type."""


def ddl(schema: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def omit_columns(schema: Columns, *names: str) -> dict[str, str]:
    return {name: sql_type for name, sql_type in schema.items() if name not in names}


# CSV fields, in file order. The transaction time and birth date remain strings until the row is validated.
RAW_TRANSACTION = {
    "idx": "bigint",
    "trans_date_trans_time": "string",
    "cc_num": "string",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "lat": "double",
    "lon": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "string",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "int",
}
TRANSACTION = RAW_TRANSACTION | {"trans_date_trans_time": "timestamp", "dob": "date"}
PAYMENT = omit_columns(TRANSACTION, "is_fraud")

ROW_FEATURES = {
    "age": "bigint",
    "hour": "bigint",
    "day_of_week": "int",
    "is_night": "int",
    "is_weekend": "int",
    "distance_user_to_merch": "double",
    "log_amt": "double",
    "log_city_pop": "double",
    "log_distance": "double",
}
HISTORY_FEATURES = {
    "user_id": "string",
    "tx_count_user": "bigint",
    "amt_mean_user": "double",
}
SCORE = {"fraud_probability": "double", "fraud_prediction": "int"}

# Model features, in input order.
NUMERIC_FEATURES = (
    "age",
    "hour",
    "day_of_week",
    "is_night",
    "is_weekend",
    "log_amt",
    "log_city_pop",
    "log_distance",
    "tx_count_user",
    "amt_mean_user",
)
CATEGORICAL_FEATURES = ("gender", "category", "state", "job")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

FILE_LINE = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

MESSAGE_ID = {"partition_id": "bigint", "msg_offset": "bigint"}
MESSAGE = MESSAGE_ID | {
    "sent_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
PUBLISHED_MESSAGE = MESSAGE | {"file_name": "string"}

# Columns common to every store of scored payments. The dashboard needs only these.
STORED_PAYMENT = PAYMENT | {"fraud_probability": "double", "inserted_at": "timestamp"}

# Lineage of a scored row, if known: its source message and the number of rows merged into it by a rewrite.
MESSAGE_LINEAGE = MESSAGE_ID | {
    "file_name": "string",
    "msg_key": "string",
    "copies": "bigint",
}
SCORED_PAYMENT = (
    PAYMENT
    | ROW_FEATURES
    | HISTORY_FEATURES
    | SCORE
    | {"inserted_at": "timestamp"}
    | MESSAGE_LINEAGE
)

LABELLED_SCORE = {
    "row_id": "bigint",
    "data_split": "string",
    "is_fraud": "int",
    "fraud_probability": "double",
}

MODEL_INPUT = {
    "slot": "bigint",
    "feature": "string",
    "category_value": "string",
    "center": "double",
    "spread": "double",
}
MODEL_NODE = {
    "tree_no": "bigint",
    "node_no": "bigint",
    "is_leaf": "boolean",
    "slot": "bigint",
    "threshold": "double",
    "missing_left": "boolean",
    "node_value": "double",
}
