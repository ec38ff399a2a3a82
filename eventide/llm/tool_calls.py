"""Tool calls of chats, linked to their results and written as training lines.

Calls and results meet by a hash join on conversation and identifier. A call may name
others whose results it needs; its level is one more than the highest of theirs, so that
levels in order, then turns, give every call after what it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

KEY = ["conv_id", "call_id"]


def argument_errors(name: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments, as a list of messages; none if they are valid.

    ``tools`` gives a JSON schema of an object for each tool: ``properties`` with a ``type``
    each (string, integer, number, boolean, array or object) and ``required``.
    """
    kinds = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}
    found = F.when(~F.coalesce(name.isin(*tools), F.lit(False)), F.array(F.lit("unknown tool")))
    found = found.when(arguments.isNull() | ~F.schema_of_variant(arguments).startswith("OBJECT"), F.array(F.lit("arguments are not an object")))
    for tool, schema in tools.items():
        checks = []
        for key, rule in schema.get("properties", {}).items():
            value = F.try_variant_get(arguments, f"$.{key}", "variant")
            if key in schema.get("required", []):
                checks.append(F.when(value.isNull(), F.lit(f"{key} is missing")))
            checks.append(F.when(value.isNotNull() & ~F.schema_of_variant(value).rlike(f"^({kinds[rule['type']]})$"), F.lit(f"{key} is not of type {rule['type']}")))
        found = found.when(name == tool, F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>"))
    return found


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one more than what they need.

    Needs that name no call of the conversation are passed over. Calls that need each other
    in a circle, and those that need them, have no level and are left out.

    Every pass replaces a need that itself has a single need by that one, adding up the steps
    between them, so a chain of n calls takes log n passes. A null need stands for the start.
    """
    known = calls.select(*KEY).where("conv_id IS NOT NULL AND call_id IS NOT NULL").distinct()
    asked = (calls.select("conv_id", "call_id", F.explode("after").alias("need")).distinct()
             .join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"]))
    links = known.join(asked, KEY, "left").withColumn("steps", F.when(F.col("need").isNull(), 0).otherwise(1).cast("long"))
    waiting = None
    while True:
        links = materialize(links, "call-links")
        single = links.groupBy(*KEY).agg(F.count("*").alias("needs"), F.max("need").alias("next"), F.max("steps").alias("more")).where("needs = 1")
        levels = single.where("next IS NULL").select(*KEY, F.col("more").alias("level"))
        before, waiting = waiting, links.where("need IS NOT NULL").select(*KEY).distinct().count()
        # Each pass gives at least one more call its level, unless only circles are left.
        if waiting in (0, before):
            return levels
        onward = single.select("conv_id", F.col("call_id").alias("need"), "next", "more", F.lit(True).alias("replaced"))
        need = F.when(F.col("replaced"), F.col("next")).otherwise(F.col("need"))
        # Steps go round and round in a circle; the bound is above any real level.
        steps = F.least(F.col("steps") + F.coalesce("more", F.lit(0)), F.lit(1 << 60))
        links = (links.join(onward, ["conv_id", "need"], "left").select(*KEY, need.alias("need"), steps.alias("steps"))
                 .groupBy(*KEY, "need").agg(F.max("steps").alias("steps")))


def linked_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row for each call, and for each result that answers none.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text) and after (ids of calls
    that it needs); ``results`` has conv_id, turn, call_id and content. Of several results to
    one id the first by turn counts, ``n_results`` tells how many there were. Each result that
    answers no call has a row of its own. ``status`` is linked, unanswered, or orphan; ``errors`` lists what the tool's schema rejects. ``line`` is
    canonical JSON: keys in order, no spaces, without nulls. Null ids link to nothing. Calls in
    a circle have a null level.
    """
    named = calls.select(*KEY).distinct()
    answers = results.join(named, KEY, "left_semi").groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("answer"), F.count("*").alias("n_results"))
    orphans = results.join(named, KEY, "left_anti").select(*KEY, F.struct("turn", "content").alias("answer"), F.lit(1).cast("long").alias("n_results"))
    rows = (calls.select(*KEY, "turn", "name", F.try_parse_json("arguments").alias("args"), F.lit(True).alias("called"))
            .join(answers, KEY, "left").join(call_levels(calls), KEY, "left").unionByName(orphans, allowMissingColumns=True))
    status = F.when(F.col("called").isNull(), "orphan").when(F.col("answer").isNull(), "unanswered").otherwise("linked")
    line = F.to_json(F.struct(F.col("args").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result")))
    return rows.select(
        *KEY, F.coalesce("turn", "answer.turn").alias("turn"), "level", "name", status.alias("status"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        F.when(F.col("called"), argument_errors(F.col("name"), F.col("args"), tools)).alias("errors"), line.alias("line"))
