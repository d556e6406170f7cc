"""Validate JSON values against per-row JSON Schemas using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKED_KEYWORDS = (
    "type enum const required properties additionalProperties items minimum maximum exclusiveMinimum exclusiveMaximum "
    "minLength maxLength minItems maxItems pattern multipleOf uniqueItems $ref allOf anyOf oneOf not"
).split()
ANNOTATIONS = "$schema $id $comment title description default examples format deprecated readOnly writeOnly".split()

_DEFINITION_KEYWORDS = ["$defs", "definitions"]
_COMBINATOR_KEYWORDS = ["anyOf", "oneOf", "not"]

# A node pairs a value with one subschema (`rule`). `branch` identifies its combinator branch and is empty outside any
# combinator. `refs` lists the references followed since the last descent into a child value.
_NODES_TYPE = "array<struct<path: string, value: variant, rule: variant, branch: string, refs: array<string>>>"
_VIOLATIONS_TYPE = "array<struct<branch: string, text: string>>"
_COMBINATORS_TYPE = "array<struct<branch: string, path: string, keyword: string, branches: array<string>>>"


def schema_violations(value: Column, schema: Column) -> Column:
    """What is wrong with a variant ``value`` by a variant ``schema``, as sorted texts like ``$.days: maximum``.

    Values are followed to any depth. A ``$ref`` is a JSON pointer from the schema's root, and a ``pattern`` is in
    Java's syntax. So that nothing passes unseen, ``unchecked`` is reported for a keyword that is neither checked nor an
    annotation, a ``$ref`` that leads nowhere or in a circle, and a malformed ``pattern``. If the value or the schema is
    null, there are no violations.
    """

    def visit_level(state: Column, level: Column) -> Column:
        def flat_map_nodes(func: Callable[[Column, Column], Column]) -> Column:
            return F.flatten(
                F.transform(
                    state["nodes"],
                    lambda node, i: func(node, F.concat_ws(" ", level, i)),
                )
            )

        nodes = flat_map_nodes(
            lambda node, name: F.concat(
                _children(node), _expand_subschemas(node, name, schema)
            )
        )
        violations = F.concat(
            state["found"], flat_map_nodes(lambda node, _: _validate_node(node, schema))
        )
        next_state = _make_state(
            nodes,
            violations,
            F.concat(flat_map_nodes(_build_combinators), state["choices"]),
        )
        return F.when(F.size(state["nodes"]) > 0, next_state).otherwise(state)

    # The number of opening braces bounds the schema depth. References may re-enter the schema at each level of the value.
    schema_json = F.to_json(schema)
    max_passes = F.when(
        schema_json.contains('"$ref"'),
        1 + F.regexp_count(F.to_json(value), F.lit(r"[{\[]")),
    ).otherwise(1)
    max_depth = 1 + F.zeroifnull(F.regexp_count(schema_json, F.lit(r"\{"))).cast(
        "bigint"
    )

    def run_pass(state: Column, pass_number: Column) -> Column:
        levels = F.sequence(pass_number * max_depth, (pass_number + 1) * max_depth - 1)
        return F.when(
            F.size(state["nodes"]) > 0, F.aggregate(levels, state, visit_level)
        ).otherwise(state)

    initial_state = _make_state(
        F.array(_make_node(F.lit("$"), value, schema, F.lit(""))), F.array(), F.array()
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.coalesce(max_passes, F.lit(1))),
        initial_state,
        run_pass,
        _evaluate_combinators,
    )


def _make_state(nodes: Column, violations: Column, combinators: Column) -> Column:
    """Build the traversal state: the nodes to validate next, plus the violations and combinators (deepest first) so far."""
    pending_nodes = F.filter(
        nodes, lambda node: node["value"].isNotNull() & node["rule"].isNotNull()
    )
    return F.struct(pending_nodes, violations, combinators).cast(
        f"struct<nodes: {_NODES_TYPE}, found: {_VIOLATIONS_TYPE}, choices: {_COMBINATORS_TYPE}>"
    )


def _make_node(
    path: Column,
    value: Column,
    subschema: Column,
    branch: Column,
    refs: Column | None = None,
) -> Column:
    refs = F.array().cast("array<string>") if refs is None else refs
    return _struct(path=path, value=value, rule=subschema, branch=branch, refs=refs)


def _make_violation(branch: Column, path: Column, message: Column) -> Column:
    return _struct(branch=branch, text=F.concat_ws(": ", path, message))


def _struct(**fields: Column) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _get(variant: Column, keyword: str, sql_type: str) -> Column:
    """Extract a field, or the whole variant if ``keyword`` is empty. Return null if it is missing or the cast fails."""
    return F.try_variant_get(variant, f"$.{keyword}" if keyword else "$", sql_type)


def _array_or_empty(items: Column) -> Column:
    return F.coalesce(items, F.array())


def _children(node: Column) -> Column:
    path = node["path"]
    value = node["value"]
    subschema = node["rule"]

    def make_property_node(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            _get(subschema, "properties", "map<string, variant>"), entry["key"]
        )
        property_schema = F.coalesce(
            declared_schema, _get(subschema, "additionalProperties", "variant")
        )
        return _make_node(
            F.concat_ws(".", path, entry["key"]),
            entry["value"],
            property_schema,
            node["branch"],
        )

    def make_item_node(item: Column, index: Column) -> Column:
        return _make_node(
            F.format_string("%s[%d]", path, index),
            item,
            _get(subschema, "items", "variant"),
            node["branch"],
        )

    property_nodes = F.transform(
        F.map_entries(_get(value, "", "map<string, variant>")), make_property_node
    )
    return _array_or_empty(
        F.coalesce(
            property_nodes,
            F.transform(_get(value, "", "array<variant>"), make_item_node),
        )
    )


def _expand_subschemas(node: Column, name: Column, schema: Column) -> Column:
    """Return nodes for the ``$ref``, ``allOf`` and combinator subschemas that apply to the same value."""
    path, value, subschema, branch, refs = (
        node[field] for field in ("path", "value", "rule", "branch", "refs")
    )

    def expand_combinator(keyword: Column) -> Column:
        def make_branch_node(branch_schema: Column, index: Column) -> Column:
            return _make_node(
                path, value, branch_schema, _make_branch_id(name, keyword, index), refs
            )

        return F.transform(_get_alternatives(subschema, keyword), make_branch_node)

    ref_node = _make_node(
        path,
        value,
        _resolve_ref(node, schema),
        branch,
        F.array_append(refs, _get(subschema, "$ref", "string")),
    )
    all_of_nodes = F.transform(
        _get(subschema, "allOf", "array<variant>"),
        lambda s: _make_node(path, value, s, branch, refs),
    )
    return F.concat(
        F.array(ref_node),
        _array_or_empty(all_of_nodes),
        F.flatten(F.transform(_get_combinator_keywords(subschema), expand_combinator)),
    )


def _resolve_ref(node: Column, schema: Column) -> Column:
    """Resolve the node's ``$ref`` to a subschema. Return null if it is absent, unresolvable or circular."""

    def resolve_token(parent: Column, token: Column) -> Column:
        key = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        member = F.try_element_at(_get(parent, "", "map<string, variant>"), key)
        return F.coalesce(
            member, F.get(_get(parent, "", "array<variant>"), key.try_cast("int"))
        )

    ref = _get(node["rule"], "$ref", "string")
    tokens = F.regexp_extract_all(
        F.try_url_decode(F.replace(ref, F.lit("+"), F.lit("%2B"))), F.lit("/([^/]*)")
    )
    return F.when(
        ref.rlike("^#(/|$)") & ~F.array_contains(node["refs"], ref),
        F.aggregate(tokens, schema, resolve_token),
    )


def _get_keywords(subschema: Column) -> Column:
    return _array_or_empty(F.map_keys(_get(subschema, "", "map<string, variant>")))


def _get_combinator_keywords(subschema: Column) -> Column:
    return F.filter(
        _get_keywords(subschema), lambda keyword: keyword.isin(_COMBINATOR_KEYWORDS)
    )


def _get_alternatives(subschema: Column, keyword: Column) -> Column:
    keyword_value = F.try_element_at(
        _get(subschema, "", "map<string, variant>"), keyword
    )
    return F.coalesce(_get(keyword_value, "", "array<variant>"), F.array(keyword_value))


def _make_branch_id(name: Column, keyword: Column, index: Column) -> Column:
    return F.concat_ws(" ", name, keyword, index)


def _build_combinators(node: Column, name: Column) -> Column:
    def make_combinator(keyword: Column) -> Column:
        branches = F.transform(
            _get_alternatives(node["rule"], keyword),
            lambda _, i: _make_branch_id(name, keyword, i),
        )
        return _struct(
            branch=node["branch"], path=node["path"], keyword=keyword, branches=branches
        )

    return F.transform(_get_combinator_keywords(node["rule"]), make_combinator)


def _evaluate_combinators(state: Column) -> Column:
    """Evaluate the combinators, innermost first, by counting their branches that have no violations."""

    def evaluate(acc: Column, combinator: Column) -> Column:
        n_valid = F.size(F.array_except(combinator["branches"], acc["branch"]))
        keyword = combinator["keyword"]
        is_valid = (
            F.when(keyword == "anyOf", n_valid > 0)
            .when(keyword == "oneOf", n_valid == 1)
            .otherwise(n_valid == 0)
        )
        violation = _make_violation(combinator["branch"], combinator["path"], keyword)
        return F.when(is_valid, acc).otherwise(F.array_append(acc, violation))

    violations = F.filter(
        F.aggregate(state["choices"], state["found"], evaluate),
        lambda v: v["branch"] == "",
    )
    return F.sort_array(F.array_distinct(violations["text"]))


def _validate_node(node: Column, schema: Column) -> Column:
    """Return the node's violations. ``unchecked`` violations have no branch, so a combinator cannot suppress them."""
    path = node["path"]
    value = node["value"]
    subschema = node["rule"]
    property_names = F.map_keys(_get(value, "", "map<string, variant>"))
    missing = F.array_except(
        _get(subschema, "required", "array<string>"), property_names
    )
    unknown = F.filter(
        _get_keywords(subschema),
        lambda keyword: ~keyword.isin(
            *CHECKED_KEYWORDS, *ANNOTATIONS, *_DEFINITION_KEYWORDS
        ),
    )
    resolved = {
        "$ref": _resolve_ref(node, schema),
        "pattern": _get_valid_pattern(subschema),
    }
    unresolved = (
        F.when(_get(subschema, key, "variant").isNotNull() & col.isNull(), key)
        for key, col in resolved.items()
    )
    unchecked = _add_prefix(
        "unchecked", F.concat(unknown, F.array_compact(F.array(*unresolved)))
    )
    # Bind the JSON string to a lambda argument so the value is serialised once instead of once per check.
    violated = F.transform(
        F.array(F.to_json(value)),
        lambda value_json: _find_violated_keywords(value, value_json, subschema),
    )[0]
    errors = F.concat(violated, _add_prefix("required", missing))
    return F.concat(
        F.transform(
            errors, lambda message: _make_violation(node["branch"], path, message)
        ),
        F.transform(
            unchecked, lambda message: _make_violation(F.lit(""), path, message)
        ),
    )


def _get_valid_pattern(subschema: Column) -> Column:
    """Return the subschema's pattern, or null if it does not compile, since matching it would fail the whole job."""
    pattern = _get(subschema, "pattern", "string")
    return F.when(
        pattern.isNotNull(),
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern),
    )


def _is_multiple(value_json: Column, divisor_json: Column) -> Column:
    """Check divisibility of JSON numbers as decimals, so 0.3 is a multiple of 0.1, or as doubles if no decimal fits."""
    doubles = value_json.try_cast("double"), divisor_json.try_cast("double")

    def get_remainder(scale: int) -> Column:
        number, divisor = (
            operand.try_cast(f"decimal(38, {scale})")
            for operand in (value_json, divisor_json)
        )
        return F.when(
            (number == doubles[0]) & (divisor == doubles[1]),
            F.try_mod(number, divisor).cast("double"),
        )

    return F.when(
        divisor_json.isNotNull(),
        F.coalesce(*map(get_remainder, (36, 18, 0)), F.try_mod(*doubles)) == 0,
    )


def _add_prefix(prefix: str, names: Column) -> Column:
    return _array_or_empty(
        F.transform(names, lambda name: F.concat_ws(" ", F.lit(prefix), name))
    )


def _find_violated_keywords(
    value: Column, value_json: Column, subschema: Column
) -> Column:
    """Return the violated keywords. A check is null, and so passes, if its keyword is absent or targets another type."""
    number = value_json.try_cast("double")
    string = F.when(value_json.startswith('"'), _get(value, "", "string"))
    elements = _get(value, "", "array<variant>")
    length = F.length(string)
    n_items = F.array_size(elements)
    n_distinct_items = F.array_size(
        F.array_distinct(F.transform(elements, lambda item: F.to_json(item)))
    )
    json_type = F.when(number.isNotNull(), "number")
    for first_char, name in {
        "{": "object",
        "[": "array",
        '"': "string",
        "n": "null",
    }.items():
        json_type = json_type.when(value_json.startswith(first_char), name)
    actual_types = F.array(
        json_type.otherwise("boolean"), F.when(number % 1 == 0, "integer").otherwise("")
    )
    allowed_types = F.coalesce(
        _get(subschema, "type", "array<string>"),
        F.array(_get(subschema, "type", "string")),
    )

    checks = {
        "not allowed": _get(subschema, "", "boolean"),
        "type": F.arrays_overlap(actual_types, allowed_types),
        "enum": F.exists(
            _get(subschema, "enum", "array<variant>"),
            lambda option: F.to_json(option) == value_json,
        ),
        "const": F.to_json(_get(subschema, "const", "variant")) == value_json,
        "minimum": number >= _get(subschema, "minimum", "double"),
        "maximum": number <= _get(subschema, "maximum", "double"),
        "exclusiveMinimum": number > _get(subschema, "exclusiveMinimum", "double"),
        "exclusiveMaximum": number < _get(subschema, "exclusiveMaximum", "double"),
        "minLength": length >= _get(subschema, "minLength", "double"),
        "maxLength": length <= _get(subschema, "maxLength", "double"),
        "minItems": n_items >= _get(subschema, "minItems", "double"),
        "maxItems": n_items <= _get(subschema, "maxItems", "double"),
        "pattern": F.regexp_like(string, _get_valid_pattern(subschema)),
        "multipleOf": _is_multiple(
            value_json, F.to_json(_get(subschema, "multipleOf", "variant"))
        ),
        "uniqueItems": F.when(
            _get(subschema, "uniqueItems", "boolean"), n_distinct_items == n_items
        ),
    }
    return F.array_compact(
        F.array(*(F.when(~check, keyword) for keyword, check in checks.items()))
    )
