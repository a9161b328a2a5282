"""Tool calls of conversations, linked with their results and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.tables import broadcast_if_small, stored

JOB = "tool_calls"
#: Type names of a schema, as patterns of the SQL types that JSON values parse to.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def call_levels(calls: DataFrame) -> DataFrame:
    """Order in which calls can run: (conv_id, call_id, level), null in a cycle.

    A call depends on the calls of its conversation whose ids its arguments
    name as ``"$id"``.  Calls without dependencies have level 0, others one more
    than the highest they depend on.  Each round settles one level of all
    conversations, so the rounds follow the longest chain, not the data.
    """
    named = F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), F.lit(1))
    nodes = calls.select("conv_id", "call_id").distinct()
    needs = calls.select("conv_id", "call_id", F.explode(F.array_distinct(named)).alias("needed")).distinct()
    needs = needs.join(nodes.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"])
    needs = stored(needs, JOB)
    settled = stored(nodes.join(needs, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)), JOB)
    waiting, level = needs, 0
    while True:
        done = settled.where(F.col("level") == level).select("conv_id", F.col("call_id").alias("needed"))
        left = stored(waiting.join(done, ["conv_id", "needed"], "left_anti"), JOB)
        free = waiting.select("conv_id", "call_id").distinct().join(left, ["conv_id", "call_id"], "left_anti")
        level += 1
        free = stored(free.withColumn("level", F.lit(level)), JOB)
        if free.isEmpty():
            return nodes.join(settled, ["conv_id", "call_id"], "left")
        settled, waiting = settled.union(free), left


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """What is wrong with the arguments of each call: (conv_id, call_id, errors), sorted; only calls with errors.

    ``schemas`` (tool, parameter, type, required) lists the parameters of every
    tool.  Errors are an unknown tool, text that is no JSON object, and missing,
    unknown or wrongly typed parameters.  A null argument counts as missing, and
    a reference to another call fits any type.
    """
    key = ["conv_id", "call_id", "tool"]
    parsed = calls.withColumn("parsed", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    tools = broadcast_if_small(schemas.select("tool").distinct())
    broken = parsed.where(~is_object).select(*key, F.lit("arguments are no object").alias("error"))
    strangers = calls.join(tools, "tool", "left_anti").select(*key, F.lit("unknown tool").alias("error"))
    sound = parsed.where(is_object).join(tools, "tool", "left_semi")
    given = sound.lateralJoin(calls.sparkSession.tvf.variant_explode(F.col("parsed").outer())).select(
        *key, F.col("key").alias("parameter"), F.schema_of_variant("value").alias("found"), F.to_json("value").alias("json")
    )
    given = given.where("found != 'VOID'")
    wanted = broadcast_if_small(schemas)
    fits = F.lit(False)
    for name, pattern in TYPES.items():
        fits = fits | ((F.col("type") == name) & F.col("found").rlike(f"^({pattern})$"))
    checked = given.join(wanted, ["tool", "parameter"], "left").select(
        *key,
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown parameter "), "parameter"))
        .when(~fits & ~F.col("json").startswith('"$'), F.concat(F.lit("wrong type of "), "parameter"))
        .alias("error"),
    )
    required = sound.select(*key).distinct().join(broadcast_if_small(schemas.where("required")), "tool")
    missing = required.join(given, [*key, "parameter"], "left_anti").select(*key, F.concat(F.lit("missing parameter "), "parameter").alias("error"))
    errors = broken.union(strangers).union(checked.where("error is not null")).union(missing)
    return errors.groupBy("conv_id", "call_id").agg(F.sort_array(F.collect_set("error")).alias("errors"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call with its result, its place in the order of calls, and its canonical JSON.

    ``calls`` has conv_id, turn, call_id, tool and arguments (JSON text),
    ``results`` conv_id, turn, call_id and content.  A call gets the first
    result with its id in a later turn.  A repeated id is one call, the first;
    a call without conversation or id is left out.

    Returns conv_id, call_id, turn, level (see :func:`call_levels`), errors
    (empty if valid), answered, and json: call and result as one object with
    sorted keys and no white space, null where arguments or result are missing
    or no JSON.  Sorting by conv_id, level, turn and call_id puts every call
    after the calls whose results it uses.
    """
    key = ["conv_id", "call_id"]
    calls = calls.where("conv_id is not null and call_id is not null").groupBy(*key)
    calls = stored(calls.agg(F.min(F.struct("turn", "tool", "arguments")).alias("call")).select(*key, "call.*"), JOB)
    answers = (
        results.select(*key, F.col("turn").alias("answer_turn"), "content")
        .join(calls.select(*key, "turn"), key)
        .where("answer_turn > turn")
        .groupBy(*key)
        .agg(F.min(F.struct("answer_turn", "content")).alias("answer"))
    )
    linked = calls.join(answers, key, "left").join(call_levels(calls), key, "left").join(argument_errors(calls, schemas), key, "left")
    text = F.to_json(
        F.to_variant_object(
            F.struct(
                F.col("call_id").alias("id"), F.col("tool").alias("name"), F.try_parse_json("arguments").alias("arguments"),
                F.col("answer.content").alias("result"),
            )
        )
    )
    return linked.select(
        *key, "turn", "level", F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
        F.col("answer").isNotNull().alias("answered"), text.alias("json"),
    )
