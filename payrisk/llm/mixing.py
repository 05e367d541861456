"""Mix sources to target weights by choosing how often each document is taken.

Every document of a source should be taken ``target / source size`` times. The
whole part is certain; the fractions are rounded by the pivotal method: two
documents meet, mass moves from one to the other at random until one fraction is
0 or 1, and the other goes on to meet the next. Mass counts in words, so a source's
words stay at its target throughout, up to the one document left at the end, and
each document's expected copies are exactly its share.

Documents meet in blocks of about ``BLOCK``; what each block leaves meets again in
the next level, a reduction tree of depth log(documents) / log(BLOCK). A source that
holds most rows is simply many blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.staging import read, stage

BLOCK = 256
EPS = 1e-9


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """One row per source: source, source_size, n_items, target.

    Sources in code-point order, null last, take ``weights`` in turn and share all
    words by them. A target stops at ``max_copies`` times its source; the excess is
    shared by weight among the others. With one level L, target = min(cap, weight * L),
    and L is the largest of (words - caps before) / (weights from here) over the sources
    in order of cap / weight.
    """
    per = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_items"))
    # One row per source from here on: these windows order sources, not documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    per = per.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    per = per.withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    per = per.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return per.select("source", "source_size", "n_items",
                      F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def _draw(h: Column, level: int) -> Column:
    """A number in [0, 1) of an item's own for each level: one used again would favour some items."""
    return F.pmod(F.xxhash64(h, F.lit(level)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _settled(p: Column) -> Column:
    return F.when(p < EPS, F.lit(0.0)).when(p > 1 - EPS, F.lit(1.0)).otherwise(p)


def _meet(state: Column, x: Column) -> Column:
    """The document carried so far meets ``x``: words move between them until one is settled."""
    c = state["carry"]

    def moved(m: Column) -> Column:
        up = m["u"] * (m["up"] + m["down"]) < m["down"]
        step = F.when(up, m["up"]).otherwise(-m["down"])
        return F.struct(_settled(c["p"] + step).alias("c"),
                        _settled(x["p"] - step * c["words"] / x["words"]).alias("x"))

    def outcome(r: Column) -> Column:
        old, new = c.withField("p", r["c"]), x.withField("p", r["x"])
        old_done, new_done = r["c"].isin(0.0, 1.0), r["x"].isin(0.0, 1.0)
        return F.struct(
            F.concat(state["done"], F.when(old_done, F.array(old)).otherwise(F.array()),
                     F.when(new_done, F.array(new)).otherwise(F.array())).alias("done"),
            F.when(~old_done, old).when(~new_done, new).alias("carry"))

    moves = F.struct(
        x["u"].alias("u"),
        F.least(1 - c["p"], x["p"] * x["words"] / c["words"]).alias("up"),
        F.least(c["p"], (1 - x["p"]) * x["words"] / c["words"]).alias("down"))
    met = _let(_let(moves, moved), outcome)
    return F.when(c.isNull(), F.struct(state["done"].alias("done"), x.alias("carry"))).otherwise(met)


def _round_blocks(items: DataFrame) -> DataFrame:
    """One row per (source, block): the settled items and the one that is left, if any."""
    item = items.schema["item"].dataType.simpleString()
    start = F.struct(F.expr(f"cast(array() as array<{item}>)").alias("done"), F.expr(f"cast(null as {item})").alias("carry"))
    blocks = items.groupBy("source", "block").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return blocks.select("source", "block", F.aggregate("items", start, _meet).alias("r")).select("source", "block", "r.done", "r.carry")


def copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, n_rows, copies.

    ``docs`` has doc_id, source and text; size is the text's words (null: 0). Rows equal
    in id, source and size are one item of ``n_rows`` rows, taken equally often, so the
    table joins back to the documents one to one. Sources without words have target 0,
    and so do their copies. Draws depend on ``seed`` and the row's values only, so
    reruns agree under any partitioning.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")
    sized = stage(docs.select("doc_id", "source", words.alias("size")), "mix-sizes")
    targets = stage(source_targets(sized, weights, max_copies), "mix-targets")
    per_item = sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n_rows"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = per_item["source"].eqNullSafe(targets["source"])
    # A size-checked join: the automatic threshold decides whether the sources are broadcast.
    items = per_item.join(targets, same, "left").select(
        per_item["source"], "doc_id", "size", "n_rows", "source_size", "target",
        F.floor(share + EPS).alias("whole"), _settled(F.greatest(share - F.floor(share + EPS), F.lit(0.0))).alias("p"),
        F.ceil(F.col("n_items") / BLOCK).alias("n_blocks"),
        F.xxhash64(F.lit(seed), "doc_id", "size").alias("h"))
    rounding = (F.col("p") > 0) & (F.col("size") > 0)
    level = items.where(rounding).select(
        "source", F.pmod("h", "n_blocks").alias("block"),
        F.struct("h", "doc_id", "size", (F.col("size") * F.col("n_rows")).cast("double").alias("words"),
                 "p", _draw(F.col("h"), 0).alias("u")).alias("item"))
    most = targets.agg(F.max("n_items")).first()[0] or 0
    settled, blocks = [], -(-most // BLOCK)
    while True:
        rounded = stage(_round_blocks(level), "mix-level")
        settled.append(rounded.select("source", F.explode("done").alias("item")))
        fresh = F.col("carry").withField("u", _draw(F.col("carry.h"), len(settled)))
        left = rounded.where("carry is not null").withColumn("carry", fresh)
        if blocks <= 1:
            last = F.col("carry").withField("p", (F.col("carry.u") < F.col("carry.p")).cast("double"))
            settled.append(left.select("source", last.alias("item")))
            break
        level = left.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("carry").alias("item"))
        blocks = -(-blocks // BLOCK)
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    certain = items.where(~rounding).select("doc_id", "source", "size", "n_rows", "source_size", "target", "whole")
    taken = extra.select(F.col("source").alias("_source"), F.col("item.doc_id").alias("_id"), F.col("item.size").alias("_size"),
                         F.col("item.p").cast("long").alias("extra"))
    drawn = items.where(rounding)
    drawn = drawn.join(taken, drawn["doc_id"].eqNullSafe(taken["_id"]) & drawn["source"].eqNullSafe(taken["_source"]) & (drawn["size"] == taken["_size"]))
    return drawn.select(*certain.columns[:-1], (F.col("whole") + F.col("extra")).alias("copies")).unionByName(
        certain.withColumnRenamed("whole", "copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with a column ``copies`` of at least 1.

    Documents taken zero times are left out; a column named ``copies`` is replaced.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+"))
    plan = copies(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies"))
    docs = docs.drop("copies")
    on = docs["doc_id"].eqNullSafe(plan["_id"]) & docs["source"].eqNullSafe(plan["_source"]) & (words == plan["_size"])
    return docs.join(plan, on).select(*[docs[c] for c in docs.columns], F.col("_copies").alias("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    plan = copies(read(spark, data_dir, "documents", "doc_id", "source", "text"))
    row = F.explode(F.array_repeat(F.lit(1), F.col("n_rows").cast("int")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), row.alias("_")).drop("_")
