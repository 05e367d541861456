"""Group near-duplicate documents by MinHash bands, odd sketches and exact sets.

A document is the set of its 5-word shingles. 128 MinHash values in 32 bands of 4 bring
similar sets into common buckets: a pair at the least similarity of 0.75 misses all of
them about five times in a million. The least 512 hashes of a set, which are its bottom-k
MinHash samples, are folded into an odd sketch, a bitmap of parities. Two sketches differ
in at most as many bits as the samples do, so with the sizes of the sets they bound the
similarity: surely for sets of up to 512 shingles, of which all are samples, and but for
about one pair in a million for larger ones. That weeds out chance meetings while a
bucket is joined, before any pair is written. What is left is compared on full sets.

Each set first meets only the least and the greatest set of its buckets, which joins most
groups at two comparisons a set. Then some hundred leaders of each bucket meet all its
members not yet known to be in the same group, and last all that is left meets. A bucket
is done as soon as its members are in one group, and no pair is given up.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import tokens
from payrisk.llm.components import components
from payrisk.llm.staging import read, stage
from payrisk.session import ship_by_value

SHINGLE = 5
BANDS, ROWS = 32, 4
#: Least hashes of a set that its sketch holds.
SAMPLES = 512
SKETCH_BITS = 1024
#: Parts of a bucket that send two leaders each to meet all its members.
PARTS = 128
#: By how many standard deviations the samples of two large sets may differ more than expected.
DEVIATIONS = 5
_RANDOM = np.random.default_rng(29).integers(1, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)

SIGNATURE = "doc_id long, n_shingles long, set_id long, bands array<long>, sketch array<long>"


def _sets(part: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after the other, and where each text's begin."""
    words = tokens.Words(data, bounds, lower=True)
    h, at = words.windows(SHINGLE)
    text = words.text[at]
    n = np.diff(words.first)
    for i in np.flatnonzero((n > 0) & (n < SHINGLE)):
        whole = np.uint64(n[i])
        for w in words.hashes[words.first[i]:words.first[i + 1]]:
            whole = tokens.mix(np.array([whole ^ w]))[0]
        h, text = np.append(h, whole), np.append(text, i)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.concatenate([[True], (h[1:] != h[:-1]) | (text[1:] != text[:-1])])[:len(h)]
    return h[new], np.searchsorted(text[new], np.arange(part.num_rows + 1))


def _sign(batches):
    names = [x.split()[0] for x in SIGNATURE.split(", ")]
    for batch in batches:
        for part, data, bounds in tokens.chunks(batch):
            h, first = _sets(part, data, bounds)
            size = np.diff(first)
            full = np.flatnonzero(size)
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            text = np.repeat(np.arange(part.num_rows), size)
            least = np.flatnonzero(np.arange(len(h)) - first[text] < SAMPLES)
            sketch = np.zeros(part.num_rows * SKETCH_BITS, np.uint8)
            np.add.at(sketch, text[least] * SKETCH_BITS + (h[least] % np.uint64(SKETCH_BITS)).astype(np.int64), np.uint8(1))
            sketch = (sketch & 1).reshape(part.num_rows, SKETCH_BITS)
            set_id = np.zeros(part.num_rows, np.uint64)
            if len(full):
                starts = first[full]
                set_id[full] = tokens.mix(np.add.reduceat(tokens.mix(h), starts) + size[full].astype(np.uint64))
                for k in range(BANDS * ROWS):
                    high = ((h * _RANDOM[0, k]) >> np.uint64(32)).astype(np.uint32)
                    bands[full, k // ROWS] = tokens.mix(bands[full, k // ROWS] + tokens.mix(np.minimum.reduceat(high, starts) + _RANDOM[1, k]))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
            bits = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(sketch, axis=1).view(np.int64).ravel()), SKETCH_BITS // 64)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(size, pa.int64()), pa.array(set_id.view(np.int64)),
                rows.cast(pa.list_(pa.int64())), bits.cast(pa.list_(pa.int64()))], names)


def _keep_sets(batches):
    for batch in batches:
        for part, data, bounds in tokens.chunks(batch):
            h, first = _sets(part, data, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array([h[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], ["node", "items"])


def _confirm(percent: int):
    """Pairs whose full sets have 100 * intersection >= percent * union."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes and sketches of two sets leave a similarity of ``percent`` possible.

    At that similarity the sets share ``common`` elements. If all elements are samples,
    the others are those in which the samples differ. Else the larger set's samples
    lack about ``missing`` of the smaller one's, give or take its square root.
    """
    a, b = F.col(f"{x}.size"), F.col(f"{y}.size")
    less, more = F.least(a, b), F.greatest(a, b)
    common = (a + b) * (percent / (100 + percent))
    missing = SAMPLES * (1 - common / more)
    sampled = F.least(less, F.lit(SAMPLES)) - SAMPLES + 2 * (missing + DEVIATIONS * F.sqrt(missing))
    most = F.when(more <= SAMPLES, a + b - 2 * common + 1e-6).otherwise(sampled)
    bits = sum((F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (100 * less >= percent * more) & (bits <= most)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    x = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Words are split at ASCII white space, A-Z equal to a-z. A text of fewer than five
    words is one shingle; one without words has none and is linked with nothing.
    component_id is the smallest doc_id that links reach, and the document that has it
    is kept. Equal texts are one group whatever their number. A null doc_id never
    names a group; such a row is kept if its group has no other id. An empty table
    gives no rows.
    """
    ship_by_value(tokens)
    ship_by_value(sys.modules[__name__])
    signed = stage(docs.select("doc_id", "text").mapInArrow(_sign, SIGNATURE), "signatures")
    # A node is a distinct set, named by its smallest doc_id.
    nodes = stage(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "bands", F.struct(F.col("n_shingles").alias("size"), "sketch").alias("brief"))).alias("m")).select(
            "set_id", F.col("m.doc_id").alias("node"), "m.bands", "m.brief"), "sets")
    entries = nodes.select("node", "brief", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi").select("bucket")
    members = stage(entries.join(shared, "bucket").withColumn("comp", F.col("node")), "buckets")
    wanted = members.select("node").distinct()
    sets = stage(docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node").mapInArrow(_keep_sets, "node long, items binary"), "shingles")

    links, labels, tested = None, None, None
    ways = {"ends": F.lit(0), "leaders": F.pmod(F.xxhash64("node"), F.lit(PARTS)), "all": F.col("node")}
    for way, part in ways.items():
        if members.isEmpty():
            break
        one = F.struct("node", "comp", "brief")
        lead = members.groupBy("bucket", part.alias("part")).agg(F.array_distinct(F.array(F.min(one), F.max(one))).alias("l"))
        lead = stage(lead.select("bucket", F.explode("l").alias("l")).select(
            "bucket", F.col("l.node").alias("lead"), F.col("l.comp").alias("of"), F.col("l.brief").alias("its")), "leaders")
        met = members.join(lead, "bucket").where(F.col("comp") != F.col("of")).where(_may_link("brief", "its", percent))
        if way == "ends":
            met = met.groupBy("node").agg(F.array(F.min("lead"), F.max("lead")).alias("l")).select("node", F.explode("l").alias("lead"))
        if way == "all":
            met = met.where("lead < node")
        pairs = met.select(F.least("lead", "node").alias("a"), F.greatest("lead", "node").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stage(pairs, "pairs")
        tested = pairs if tested is None else tested.unionByName(pairs)
        found = stage(_with_sets(pairs, sets).mapInArrow(_confirm(percent), "a long, b long"), "links")
        left = members
        if way == "leaders":
            left = left.join(lead.select("bucket", F.col("lead").alias("node")), ["bucket", "node"], "left_anti")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = components(links)
            left = left.drop("comp").join(labels, "node", "left").withColumn("comp", F.coalesce("comp", "node"))
        if way != "all":
            open_ = left.groupBy("bucket").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi")).where("lo < hi").select("bucket")
            members = stage(left.join(open_, "bucket").select("bucket", "node", "comp", "brief"), "buckets")
    groups = nodes.select("set_id", "node")
    if labels is not None:
        groups = groups.join(labels, "node", "left").select("set_id", F.coalesce("comp", "node").alias("node"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without the documents whose group has a smaller doc_id; columns unchanged.

    Of rows equal in doc_id and text one stays.
    """
    gone = near_duplicates(docs, percent).where("not kept and doc_id is not null").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_id"], "left_anti").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles, and the one to keep of each."""
    return near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))
