"""DuckDB SQL that scores rows by recursively traversing the saved trees."""

from swipewatch.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_MODEL_INPUT_EXPR = " ".join(
    [
        "CASE i.feature",
        *(
            f"WHEN '{name}' THEN (r.{name} - i.center) / i.spread"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"WHEN '{name}' THEN if(r.{name} = i.category_value, 1, 0)"
            for name in CATEGORICAL_FEATURES
        ),
        "END",
    ]
)


def build_tree_traversal_cte(features_sql: str, model_name: str) -> str:
    """Build a WITH clause defining ``walk`` (the nodes each row visits in each tree) and ``scores`` (scored rows)."""
    return f"""
    WITH RECURSIVE
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({features_sql})),
    nodes AS (FROM model_nodes WHERE model_name = '{model_name}'),
    walk AS (
        SELECT row_no, nodes.*, NULL::VARCHAR AS by_feature, 0::DOUBLE AS credit FROM numbered, nodes WHERE node_no = 1
        UNION ALL
        SELECT step.row_no, child.*, step.feature, child.node_value - step.node_value
        FROM (
            SELECT w.row_no, w.tree_no, w.node_value, i.feature,
                   2 * w.node_no + if(coalesce({_MODEL_INPUT_EXPR} < w.threshold, w.missing_left), 0, 1) AS next_node
            FROM walk w
            JOIN numbered r ON r.row_no = w.row_no
            JOIN model_inputs i ON i.model_name = w.model_name AND i.slot = w.slot
            WHERE NOT w.is_leaf
        ) step
        JOIN nodes child ON child.tree_no = step.tree_no AND child.node_no = step.next_node
    ),
    scores AS (
        SELECT *, (fraud_probability >= 0.3)::INTEGER AS fraud_prediction
        FROM numbered
        JOIN (SELECT row_no, 1 / (1 + exp(-sum(node_value))) AS fraud_probability FROM walk WHERE is_leaf GROUP BY ALL)
        USING (row_no)
    )
    """


def scored(features_sql: str, model_name: str = "live") -> str:
    """Build a query that adds the model's fraud probability and prediction to the rows of ``features_sql``."""
    return f"{build_tree_traversal_cte(features_sql, model_name)} SELECT * EXCLUDE (row_no) FROM scores"
