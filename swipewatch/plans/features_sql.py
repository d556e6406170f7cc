"""DuckDB SQL equivalents of the ``features`` plans."""

from swipewatch.operators.features_sql import (
    LABELLED_FEATURES,
    PAYMENT_ORDER,
    TRAINING_FEATURES,
    build_features_query,
)
from swipewatch.operators.parsing_sql import VALID_TEST_ROWS, VALID_TRAINING_ROWS
from swipewatch.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    ROW_FEATURES,
)

TRANSACTION_FEATURES = (
    f"SELECT idx, {', '.join(ROW_FEATURES)} FROM ({TRAINING_FEATURES})"
)

CARD_HISTORY_FEATURES = (
    f"SELECT idx, user_id, tx_count_user, amt_mean_user FROM ({TRAINING_FEATURES})"
)

_BATCHED = (
    f"SELECT *, floor(idx / 3000)::BIGINT AS batch_id FROM ({VALID_TRAINING_ROWS})"
)
BATCH_SCOPED_CARD_HISTORY = f"""
SELECT idx, batch_id, tx_count_user, amt_mean_user FROM ({build_features_query(_BATCHED, card="batch_id, cc_num")})
"""

_PERIODS = f"SELECT 0 AS period, * FROM ({VALID_TRAINING_ROWS}) UNION ALL SELECT 1, * FROM ({VALID_TEST_ROWS})"
EXTEND_CARD_HISTORY = f"""
SELECT idx, tx_count_user, amt_mean_user FROM ({build_features_query(_PERIODS, f"period, {PAYMENT_ORDER}")}) WHERE period = 1
"""

FEATURE_MATRIX = f"SELECT data_split, idx, {', '.join(FEATURES)}, is_fraud FROM ({LABELLED_FEATURES})"

_NUMERIC_INPUTS = [
    f"""SELECT '{name}' AS feature, '' AS category_value, coalesce(avg({name}), 0) AS center,
               if(count(DISTINCT {name}) > 1, stddev_pop({name}), 1) AS spread, count({name}) AS train_rows
        FROM fitted"""
    for name in NUMERIC_FEATURES
]
_CATEGORICAL_INPUTS = [
    f"SELECT '{name}', {name}, 0, 1, count(*) FROM fitted WHERE {name} IS NOT NULL GROUP BY {name}"
    for name in CATEGORICAL_FEATURES
]
FIT_PREPROCESSING = f"""
WITH fitted AS MATERIALIZED (FROM ({TRAINING_FEATURES}) WHERE is_fraud IN (0, 1))
SELECT row_number() OVER (ORDER BY list_position({list(FEATURES)}, feature), category_value) - 1 AS slot, *
FROM ({" UNION ALL ".join(_NUMERIC_INPUTS + _CATEGORICAL_INPUTS)})
"""

_SCALED = (
    f"""(SELECT (r.{name} - center) / spread FROM layout WHERE feature = '{name}') AS "{name}" """
    for name in NUMERIC_FEATURES
)
STANDARDIZE_NUMERIC_FEATURES = f"""
WITH layout AS MATERIALIZED ({FIT_PREPROCESSING})
SELECT data_split, idx, {", ".join(_SCALED)} FROM ({LABELLED_FEATURES}) r
"""

_ONE_HOT_INDICES = (
    f"(SELECT slot - 10 FROM layout WHERE feature = '{name}' AND category_value = r.{name})::INTEGER AS {name}_pos"
    for name in CATEGORICAL_FEATURES
)
ONE_HOT_CATEGORIES = f"""
WITH layout AS MATERIALIZED ({FIT_PREPROCESSING})
SELECT idx, (SELECT count(*) - 10 FROM layout)::INTEGER AS width, {", ".join(_ONE_HOT_INDICES)} FROM ({VALID_TEST_ROWS}) r
"""
