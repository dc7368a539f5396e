"""Chat formatting for conversations with tool calls, using only built-in Spark expressions.

The input log has one row per message: `conv_id`, `turn`, `role` and `text`. Assistant rows may have `tool_calls`, an
array of (`id`, `name`, `arguments` as a JSON string), and tool rows have the `tool_call_id` they respond to. Arguments
reference the result of another call in the same conversation as `${call_id}`.

Calls and results are linked by a hash join on the call id. No step requires a long conversation to fit in one task, so
conversations of any length are distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.llm.frames import column, materialize_lookup, text_column
from snapsync.llm.json_schema import schema_depth, find_violations
from snapsync.operators.joins import adaptive_skew_join
from snapsync.operators.sequences import add_row_numbers
from snapsync.scratch import materialize, save

MESSAGES_PER_PART = 1000

_CALL_KEY = ["conversation", "call_id"]
_SORT_COLUMNS = ["slot", "call_id", "kind", "logged", "message"]
_MAX_MESSAGES_IN_TASK = 2000
_CALLS_TYPE = "array<struct<id:string,name:string,arguments:string>>"
_PLACEHOLDER_PATTERN = r"\$\{([^{}]+)\}"
_MAX_TURN = (1 << 63) - 1


def _extract_events(messages: DataFrame) -> DataFrame:
    """Return one row per text, call and result, with its `kind` and `logged` position. `conversation` is never null."""
    tool_calls = (
        column("tool_calls") if "tool_calls" in messages.columns else F.lit(None)
    )
    tool_call_id = (
        column("tool_call_id") if "tool_call_id" in messages.columns else F.lit(None)
    )
    normalized = messages.select(
        F.struct(column("conv_id")).alias("conversation"),
        F.coalesce(column("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        text_column("role").alias("role"),
        text_column("text").alias("text"),
        F.coalesce(tool_calls.cast(_CALLS_TYPE), F.array()).alias("calls"),
        tool_call_id.cast("string").alias("answers"),
    )
    # Step 0 is the message text; later steps are its tool calls.
    exploded = normalized.select(
        "*", F.posexplode(F.concat(F.array(F.lit(None)), "calls")).alias("step", "call")
    )
    return exploded.filter(
        "step > 0 OR size(calls) = 0 OR text <> '' OR answers IS NOT NULL"
    ).selectExpr(
        "conversation",
        "struct(turn, step) AS logged",
        "if(step > 0, 'call', if(answers IS NOT NULL OR role = 'tool', 'result', 'text')) AS kind",
        "if(step > 0, call.id, answers) AS call_id",
        "role",
        "if(step > 0, call.arguments, text) AS content",
        "call.name AS name",
    )


def _aggregate_calls(events: DataFrame) -> DataFrame:
    """Return `n_calls`, `n_results`, the log position and the dependencies for each id used by a call."""

    def filter_by_kind(kind: str) -> DataFrame:
        return events.filter(f"kind = '{kind}' AND call_id IS NOT NULL")

    dependencies = F.array_distinct(
        F.regexp_extract_all("content", F.lit(_PLACEHOLDER_PATTERN))
    )
    calls = (
        filter_by_kind("call")
        .groupBy(*_CALL_KEY)
        .agg(
            F.count("*").alias("n_calls"),
            F.min("logged").alias("called"),
            F.min(dependencies).alias("dependencies"),
        )
    )
    results = (
        filter_by_kind("result")
        .groupBy(*_CALL_KEY)
        .agg(F.count("*").alias("n_results"))
    )
    return materialize(
        calls.join(results.hint("shuffle_hash"), _CALL_KEY, "left").fillna(
            {"n_results": 0}
        )
    )


def _reschedule_calls(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the calls that need reordering, with their new `place` or a `cyclic` flag.

    A `place` is an anchor call's log position plus the dependency chain from that call. Each iteration moves calls
    after their dependencies, propagating only from the calls moved in the previous iteration. A correctly ordered log
    converges in one iteration. A call that appears in its own chain closes a cycle and is not moved again.
    """
    initial_pos = F.expr(
        "struct(called AS anchor, 0 AS depth, CAST(array() AS array<string>) AS chain)"
    )
    frontier = calls.select(*_CALL_KEY, initial_pos.alias("place"))
    moved = frontier.limit(0).withColumn("cyclic", F.lit(False))
    while True:
        next_pos = "struct(place.anchor, place.depth + 1 AS depth, array_append(place.chain, call_id) AS chain) AS offer"
        upstream = frontier.selectExpr("conversation", "call_id AS needs", next_pos)
        candidates = adaptive_skew_join(edges, upstream, ["needs", "conversation"])
        latest = candidates.groupBy(*_CALL_KEY).agg(
            F.max("offer").alias("offer"), F.max(initial_pos).alias("in_place")
        )
        joined = latest.join(moved, _CALL_KEY, "full").selectExpr(
            *_CALL_KEY,
            "offer",
            "place IS NOT NULL AS was_moved",
            "coalesce(place, in_place) AS held",
            "coalesce(cyclic OR array_contains(offer.chain, call_id), false) AS cyclic",
        )
        flagged = joined.withColumn(
            "moves", F.expr("coalesce(NOT cyclic AND offer > held, false)")
        )
        affected = flagged.filter("moves OR cyclic OR was_moved")
        positions = affected.selectExpr(
            *_CALL_KEY, "if(moves, offer, held) AS place", "cyclic", "moves"
        )
        checkpoint = save(positions, n=F.count_if("moves"))
        moved = checkpoint.rows.drop("moves")
        frontier = checkpoint.rows.filter("moves")
        if not checkpoint.metrics["n"]:
            return moved


def _topologically_sort_calls(events: DataFrame) -> DataFrame:
    """Return the `_aggregate_calls` counts with each call's topological sort key (`slot`) and dependency errors."""
    call_stats = _aggregate_calls(events)
    calls = call_stats.filter("n_calls = 1")
    edges = calls.select(*_CALL_KEY, "called", F.explode("dependencies").alias("needs"))
    unmatched = edges.join(
        calls.selectExpr("conversation", "call_id AS needs"),
        ["conversation", "needs"],
        "left_anti",
    )
    dangling = unmatched.select(*_CALL_KEY, F.lit(True).alias("dangling")).distinct()
    slot_expr = "struct(coalesce(place.anchor, called) AS anchor, coalesce(place.depth, 0) AS depth, called)"
    scheduled = call_stats.join(
        _reschedule_calls(calls, edges), _CALL_KEY, "left"
    ).join(dangling, _CALL_KEY, "left")
    return scheduled.selectExpr(
        *_CALL_KEY,
        "n_calls",
        "n_results",
        "cyclic",
        "dangling",
        f"if(n_calls = 1, {slot_expr}, NULL) AS slot",
    )


def _parse_tool_schemas(tools: DataFrame) -> DataFrame:
    """Parse one `schema` per tool `name`. A null or malformed schema accepts any arguments."""
    unique_tools = tools.groupBy(text_column("name").alias("name")).agg(
        F.max(text_column("parameters")).alias("text")
    )
    schema = F.coalesce(F.try_parse_json("text"), F.parse_json(F.lit("true")))
    depth = F.coalesce(schema_depth(F.col("text")), F.lit(0))
    return materialize(
        unique_tools.select("name", schema.alias("schema"), depth.alias("levels"))
    )


def _validation_errors() -> Column:
    checks = {
        "missing_role": "kind = 'text' AND role IS NULL",
        "missing_id": "kind <> 'text' AND call_id IS NULL",
        "ambiguous_id": "n_calls > 1",
        "orphan_result": "kind = 'result' AND call_id IS NOT NULL AND n_calls IS NULL",
        "repeated_result": "kind = 'result' AND n_calls = 1 AND n_results > 1",
        "missing_result": "kind = 'call' AND n_results = 0",
        "cyclic_dependency": "kind = 'call' AND cyclic",
        "unknown_dependency": "kind = 'call' AND dangling",
        "unknown_tool": "kind = 'call' AND schema IS NULL",
        "malformed_arguments": "kind = 'call' AND arguments IS NULL",
    }
    failed_checks = F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in checks.items())
        )
    )
    can_validate = F.col("arguments").isNotNull() & F.col("schema").isNotNull()
    violations = find_violations(F.col("arguments"), F.col("schema"), F.col("levels"))
    return F.concat(
        failed_checks, F.when(can_validate, violations).otherwise(F.array())
    )


# Fields are listed in sorted order and nulls are omitted. Variant values already serialise with sorted keys.
_MESSAGE_JSON = """to_json(struct(
    if(kind = 'call', NULL, coalesce(content, '')) AS content,
    CASE kind WHEN 'call' THEN 'assistant' WHEN 'result' THEN 'tool' ELSE role END AS role,
    if(kind = 'call', struct(arguments, call_id AS id, name, if(arguments IS NULL, content, NULL) AS raw), NULL)
        AS tool_call,
    if(kind = 'result', call_id, NULL) AS tool_call_id
), map('ignoreNullFields', 'true'))"""


def _add_row_numbers(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add `row_no` within each conversation using a window, or range partitioning if it is too long for one task."""
    sizes = events.groupBy("conversation").count()
    oversized = materialize_lookup(
        sizes.filter(F.col("count") > _MAX_MESSAGES_IN_TASK).drop("count")
    )
    row_no = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS))
        .cast("long")
    )
    if not oversized.n_rows:
        return df.withColumn("row_no", row_no)
    long_convs = add_row_numbers(
        materialize(df.join(oversized.rows, "conversation", "left_semi")),
        ["conversation"],
        _SORT_COLUMNS,
    )
    short_convs = df.join(oversized.rows, "conversation", "left_anti").withColumn(
        "row_no", row_no
    )
    return short_convs.unionByName(long_convs.drop("group_size"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results, returning one row per text, call and result.

    The output columns are `conv_id`, a zero-based `position`, `kind`, `call_id`, `problems` and `message`. Log order is
    preserved, except that a call follows the results it references and a result immediately follows its call.
    `message` is canonical JSON, with keys sorted at every depth and no whitespace. Arguments are validated against the
    `parameters` JSON Schema for that `name` in `tools`; null or blank arguments are treated as an empty object.

    No rows are dropped. `problems` lists the errors from `json_schema.find_violations`, plus any of `missing_role`,
    `missing_id`, `ambiguous_id`, `orphan_result`, `repeated_result`, `missing_result`, `cyclic_dependency` (on the call
    that closes the cycle), `unknown_dependency`, `unknown_tool` and `malformed_arguments` (preserved as `raw` text).

    Calls that share an id, such as duplicate rows, keep their log positions, as do their results. Rows with a null
    `conv_id` form one conversation, null turns sort last, and ties on turn are broken by the message JSON. Null text is
    treated as empty, and text is never truncated. Empty input returns no rows.
    """
    events = _extract_events(messages)
    linked = adaptive_skew_join(
        events.filter("call_id IS NOT NULL"),
        _topologically_sort_calls(events),
        _CALL_KEY[::-1],
        "left",
    )
    all_events = linked.unionByName(
        events.filter("call_id IS NULL"), allowMissingColumns=True
    )
    calls = all_events.filter("kind = 'call'").join(
        _parse_tool_schemas(tools), "name", "left"
    )
    parsed = calls.withColumn(
        "arguments", F.expr("try_parse_json(coalesce(nullif(trim(content), ''), '{}'))")
    )
    formatted = parsed.unionByName(
        all_events.filter("kind <> 'call'"), allowMissingColumns=True
    ).select(
        "conversation",
        "conversation.conv_id",
        F.expr(
            "coalesce(slot, struct(logged AS anchor, 0 AS depth, logged AS called)) AS slot"
        ),
        "call_id",
        "kind",
        "logged",
        F.expr(_MESSAGE_JSON).alias("message"),
        _validation_errors().alias("problems"),
    )
    position = F.expr("row_no - 1 AS position")
    return _add_row_numbers(formatted, events).select(
        "conv_id", position, "kind", "call_id", "problems", "message"
    )


def serialise_conversations(
    linked: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Serialise the output of `link_tool_calls` to one canonical `{"messages":[...]}` document per conversation.

    Returns `conv_id`, `part`, `n_messages`, `n_calls`, the distinct `problems` and `json`. Conversations with more than
    `messages_per_part` messages continue in parts 1, 2 and so on, which bounds row size without dropping messages.
    """
    parts = linked.groupBy(
        "conv_id", F.expr(f"position DIV {messages_per_part} AS part")
    )
    sorted_messages = F.sort_array(F.collect_list(F.struct("position", "message")))[
        "message"
    ]
    return parts.agg(
        F.count("*").alias("n_messages"),
        F.expr("count_if(kind = 'call') AS n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_messages, ","), F.lit("]}")
        ).alias("json"),
    )
