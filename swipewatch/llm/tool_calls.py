"""Format tool-use conversations: match calls to results, then order, validate and serialize them as canonical JSON.

Only DataFrame operations are used, and conversations are never collected, so they can be of any length. Each output
line is a separate row, with its order given by ``turn`` and ``step``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.json_schema import schema_violations
from swipewatch.operators.frames import conform_to_schema, union_by_name
from swipewatch.operators.lookup import HOT_SHARE, look_up, null_safe_join, salted_join
from swipewatch.workspace import materialize

MESSAGE_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>",
    "tool_call_id": "string",
}
TOOL_SCHEMA = {"name": "string", "parameters": "string"}

_JOIN_KEYS = ["conv_id", "call_id"]
_HOT_KEY_MIN_ROWS = 200


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one formatted and validated row per message, tool call and tool result.

    The output columns are ``conv_id``, ``turn``, ``step``, ``kind``, ``call_id``, ``problems`` and ``json``.

    ``messages`` and ``tools`` follow ``MESSAGE_SCHEMA`` and ``TOOL_SCHEMA``; extra columns are ignored. ``arguments``
    holds JSON and ``parameters`` holds a JSON Schema. A result is a message with the role ``tool``.

    A message is step 0 of its turn. Its calls follow in dependency order, with ties broken by their original order,
    and each result is placed directly after its call. The JSON has sorted keys, no spaces and no trailing zeros; null
    message fields are omitted.

    No rows are dropped, including duplicates. Validation errors are listed in ``problems``:

    - ``missing_id``: the call or result has a null ID and cannot be matched.
    - ``missing_result``, ``missing_call``: the conversation has no matching result or call with that ID.
    - ``repeated_call``, ``repeated_result``: the ID is duplicated; results are matched to its first call.
    - ``result_before_call``: the result's turn is earlier than its call's.
    - ``dependency_cycle``: the call is in a cycle or depends on one; such calls sort last.
    - ``unmet_dependency``: a dependency is in neither the same message nor an earlier turn.
    - ``unknown_tool``, ``bad_schema`` (invalid JSON, or conflicting schemas for one name), ``malformed_arguments``
      (kept as a string; null arguments are treated as an empty object), and any errors from ``schema_violations``.

    Rows with a null conversation ID are treated as one conversation, and null turns sort first.
    """
    messages = conform_to_schema(messages, MESSAGE_SCHEMA)
    is_result = F.col("role").eqNullSafe("tool")
    results = messages.filter(is_result).select(
        "conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text"
    )
    calls = _order_calls_by_dependency(messages)
    summaries = _CallIdSummaries(calls, results)

    message_lines = _format_json_lines(
        messages.filter(~is_result).withColumn("step", F.lit(0)),
        "message",
        content="text",
        role="role",
    )
    lines = union_by_name(
        message_lines,
        _format_calls(summaries.attach(calls), tools),
        _format_results(summaries.attach(results)),
    )
    problems = F.coalesce("problems", F.array()).alias("problems")
    return lines.select("conv_id", "turn", "step", "kind", "call_id", problems, "json")


def _order_calls_by_dependency(messages: DataFrame) -> DataFrame:
    """Return one row per call, with an odd-numbered ``step`` and the IDs it depends on from ``earlier`` turns.

    A call's level is the length of its longest dependency chain within the message. Levels are propagated for N
    iterations, where N is the number of calls. Only calls in or downstream of a cycle reach level N.
    """
    calls = F.col("tool_calls")
    ids = F.col("ids")
    dependencies = F.col("needs")

    def get_dependency_indices(call: Column) -> Column:
        local_deps = F.array_intersect(F.array_compact(call["depends_on"]), ids)
        return F.transform(local_deps, lambda dep_id: F.array_position(ids, dep_id) - 1)

    def propagate_levels(levels: Column, _: Column) -> Column:
        candidate_levels = F.transform(
            dependencies,
            lambda indices: F.transform(indices, lambda index: levels[index] + 1),
        )
        return F.transform(
            candidate_levels, lambda candidates: F.zeroifnull(F.array_max(candidates))
        )

    def annotate_call(entry: Column) -> Column:
        call = calls[entry["place"]]
        external_deps = F.array_except(F.array_compact(call["depends_on"]), ids)
        return call.withField("in_cycle", entry["level"] >= F.size(ids)).withField(
            "earlier", external_deps
        )

    call_messages = messages.filter(F.array_size(calls) > 0).withColumn(
        "ids", calls["id"]
    )
    call_messages = call_messages.withColumn(
        "needs", F.transform(calls, get_dependency_indices)
    )
    levels = F.aggregate(
        dependencies, F.array_repeat(F.lit(0), F.size(dependencies)), propagate_levels
    )
    order = F.sort_array(
        F.transform(
            levels,
            lambda level, index: F.struct(level.alias("level"), index.alias("place")),
        )
    )
    ordered = call_messages.select(
        "conv_id",
        "turn",
        F.posexplode(F.transform(order, annotate_call)).alias("rank", "call"),
    )
    step = (2 * F.col("rank") + 1).alias("step")
    return ordered.select("conv_id", "turn", step, "call.*").withColumnRenamed(
        "id", "call_id"
    )


class _CallIdSummaries:
    """Aggregated statistics for each ``(conv_id, call_id)`` key.

    Calls and results are hash-joined to the summaries rather than to each other, so duplicate IDs cannot cause join
    fan-out. The summaries also identify the hot keys that need salting.
    """

    def __init__(self, calls: DataFrame, results: DataFrame):
        dependencies = calls.selectExpr(
            "conv_id", "turn", "call_id AS needed_by", "explode(earlier) AS call_id"
        )
        sources = {"call": calls, "result": results, "need": dependencies}
        references = union_by_name(
            *(df.withColumn("side", F.lit(source)) for source, df in sources.items())
        )
        is_call = F.col("side") == "call"
        summaries = materialize(
            references.groupBy(*_JOIN_KEYS).agg(
                F.count("*").alias("uses"),
                F.count_if(is_call).alias("n_calls"),
                F.count_if(F.col("side") == "result").alias("n_results"),
                F.min(
                    F.when(
                        is_call & F.col("call_id").isNotNull(), F.struct("turn", "step")
                    )
                ).alias("first_call"),
            )
        )
        total = summaries.agg(F.sum("uses")).first()[0] or 0
        hot_keys = summaries.filter(
            F.col("uses") > max(HOT_SHARE * total, _HOT_KEY_MIN_ROWS)
        )
        self._frequent = [
            key_hash
            for (key_hash,) in hot_keys.select(F.xxhash64(*_JOIN_KEYS)).collect()
        ]

        joined_deps = self._join(dependencies, summaries)
        is_met = F.col("first_call").isNotNull() & _is_before(
            F.col("first_call.turn"), F.col("turn")
        )
        unmet = (
            joined_deps.filter(~is_met)
            .select("conv_id", "needed_by", F.lit(True))
            .distinct()
            .toDF(*_JOIN_KEYS, "has_unmet_need")
        )
        self._summaries = materialize(
            null_safe_join(summaries, unmet, _JOIN_KEYS, "left")
        )

    def attach(self, df: DataFrame) -> DataFrame:
        return self._join(df, self._summaries)

    def _join(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        return salted_join(
            df,
            summaries.hint("shuffle_hash"),
            _JOIN_KEYS,
            df.columns,
            "inner",
            self._frequent,
        )


def _is_before(turn: Column, other: Column) -> Column:
    """Compare turns with nulls first, by wrapping them in arrays, where null sorts lowest."""
    return F.array(turn) < F.array(other)


def _format_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    canonical = F.coalesce(F.to_json(F.try_parse_json("parameters")), F.lit(""))
    schema = (
        F.when(F.min(canonical) == F.max(canonical), F.min(canonical))
        .otherwise("")
        .alias("schema_text")
    )
    schemas = (
        conform_to_schema(tools, TOOL_SCHEMA)
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(schema)
    )
    parsed = look_up(calls, schemas, ["name"], _JOIN_KEYS, "left").withColumns(
        {
            "schema": F.try_parse_json("schema_text"),
            "parsed": F.try_parse_json(F.coalesce("arguments", F.lit("{}"))),
        }
    )
    checks = _build_call_id_checks(
        missing_result=F.col("n_results") == 0, repeated_call=F.col("n_calls") > 1
    ) | {
        "dependency_cycle": F.col("in_cycle"),
        "unmet_dependency": F.col("has_unmet_need"),
        "unknown_tool": F.col("schema_text").isNull(),
        "bad_schema": F.col("schema_text") == "",
        "malformed_arguments": F.col("parsed").isNull(),
    }
    violations = schema_violations(F.col("parsed"), F.col("schema"))
    validated = parsed.withColumn(
        "problems", F.concat(_get_true_condition_names(checks), violations)
    )
    call = _build_sorted_struct(
        arguments=F.coalesce("parsed", F.col("arguments").cast("variant")),
        depends_on=F.nullif(
            F.sort_array(F.array_distinct(F.array_compact("depends_on"))), F.array()
        ),
        id="call_id",
        name="name",
    )
    return _format_json_lines(
        validated, "call", role=F.lit("assistant"), tool_call=call
    )


def _format_results(results: DataFrame) -> DataFrame:
    call = F.col("first_call")
    checks = _build_call_id_checks(
        missing_call=call.isNull(),
        repeated_result=F.col("n_results") > 1,
        result_before_call=call.isNotNull() & _is_before(F.col("turn"), call["turn"]),
    )
    order_columns = {
        "turn": F.nvl2(call, call["turn"], "turn"),
        "step": F.zeroifnull(call["step"] + 1),
    }
    repositioned = results.withColumn(
        "problems", _get_true_condition_names(checks)
    ).withColumns(order_columns)
    content = F.coalesce(F.try_parse_json("text"), F.col("text").cast("variant"))
    return _format_json_lines(
        repositioned,
        "result",
        content=content,
        role=F.lit("tool"),
        tool_call_id="call_id",
    )


def _build_call_id_checks(**conditions: Column) -> dict[str, Column]:
    """Add a ``missing_id`` check, and apply the given checks only where ``call_id`` is not null."""
    has_id = F.col("call_id").isNotNull()
    return {"missing_id": ~has_id} | {
        name: has_id & condition for name, condition in conditions.items()
    }


def _get_true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _build_sorted_struct(**fields: Column | str) -> Column:
    return F.named_struct(
        *(arg for name in sorted(fields) for arg in (F.lit(name), fields[name]))
    )


def _format_json_lines(df: DataFrame, kind: str, **fields: Column | str) -> DataFrame:
    passthrough_columns = [
        name
        for name in ("conv_id", "turn", "step", "call_id", "problems")
        if name in df.columns
    ]
    json = F.to_json(_build_sorted_struct(**fields), {"ignoreNullFields": "true"})
    return df.select(
        *passthrough_columns, F.lit(kind).alias("kind"), json.alias("json")
    )
