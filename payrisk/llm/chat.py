"""Render a dialogue once for each participant, that speaker being the assistant.

A model trained on the result learns to speak for any party. The others keep their
names and appear as users; only the speaker's own turns count in the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.staging import read


def rotate(turns: DataFrame, speaker: str = "role", narrator: str = "system", part_turns: int | None = None) -> DataFrame:
    """One row per dialogue, participant and part: conv_id, speaker, part, text, targets.

    ``turns`` has conv_id, turn, text and a column that names the speaker. ``targets`` are
    the character spans [start, end) of the speaker's turns with their end marks; nothing
    else is trained on. Turns of the ``narrator`` are instructions to all and take no
    perspective.

    A dialogue is one part, 0, unless ``part_turns`` is set: then part p holds the turn numbers from
    p * part_turns on, after all instructions of earlier parts, for those who speak in it. Use it
    where single dialogues don't fit in a row.

    Null turn numbers come first. Equal rows are one turn. A null text is empty and a null speaker is
    called "unknown". Control marks in a turn or name lose their form and line breaks in a name
    become spaces, so neither can end a turn or its header.
    """
    plain = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "< |$1| >")
    said = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), F.coalesce(F.col(speaker), F.lit("unknown")).alias("name"),
                        plain(F.coalesce("text", F.lit(""))).alias("content")).distinct()
    part = F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0)) if part_turns else F.lit(0).cast("long")
    said = said.withColumn("part", part)
    if part_turns:
        last = said.groupBy("conv_id").agg(F.max("part").alias("last")).withColumnRenamed("conv_id", "_conv")
        again = said.where(F.col("name") == narrator).join(last, said["conv_id"].eqNullSafe(last["_conv"])).where("part < last")
        again = again.select("conv_id", "turn", "name", "content", F.explode(F.sequence(F.col("part") + 1, "last")).alias("part"))
        said = said.unionByName(again)

    shown = F.translate(plain(F.col("name")), "\r\n", "  ")
    header = lambda role: F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    said = said.withColumn("head", header(F.when(F.col("name") == narrator, "system").otherwise(F.concat(F.lit("user name="), shown))))
    said = said.withColumn("body", F.concat("content", F.lit("<|im_end|>\n")))
    # Where a turn starts for its own speaker: after all before it, of which the speaker's own have another header.
    order = ["turn", "name", "content"]
    before = lambda *by: Window.partitionBy("conv_id", "part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = F.length(header(F.lit("assistant")))
    said = said.withColumn("at", F.coalesce(F.sum(F.length("head") + F.length("body")).over(before()), F.lit(0)))
    said = said.withColumn("at", F.col("at") + F.coalesce(F.sum(own - F.length("head")).over(before("name")), F.lit(0)) + own)
    span = F.struct(F.col("at").cast("int").alias("start"), (F.col("at") + F.length("body") - 1).cast("int").alias("end"))
    people = said.where(F.col("name") != narrator).groupBy(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.col("name").alias("speaker")).agg(
        F.array_sort(F.collect_list(span)).alias("targets"))
    whole = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct(*order, "head", "body"))).alias("turns"))
    views = whole.join(people, whole["conv_id"].eqNullSafe(people["_conv"]) & (whole["part"] == people["_part"]))
    line = lambda t: F.concat(F.when(t["name"] == F.col("speaker"), header(F.lit("assistant"))).otherwise(t["head"]), t["body"])
    return views.select("conv_id", "speaker", "part", F.array_join(F.transform("turns", line), "").alias("text"), "targets")


def speaker_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate(read(spark, data_dir, "conversations", "conv_id", "turn", "role", "text"))
