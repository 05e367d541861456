"""Gradient-boosted trees for many rows: one short job per level of a tree.

The objective and the model are those of MLlib's ``GBTClassifier`` (logistic loss on labels -1 and 1,
leaf means, the first tree counted in full), whose settings the fit takes and whose model it returns.
Rows are coded once, one small number per feature, a nominal feature's one-hot slots sharing one.
Two features share a code, so that one pass over the rows counts both.
A level's job counts rows, positives and residuals per node, feature and code; only the smaller
child of a split is counted, the other is what remains of its parent.

Residuals are rounded to a fine grid, so their sums are exact and ignore partitioning. Whether a
tree takes a row is a function of the row's values, the seed and the tree.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from typing import List, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import ship_by_value, work_dir

#: Rows that are worked on at a time: few enough for a core's own cache.
BLOCK = 32_768
#: Most cells of two features that are counted together.
MOST_CELLS = 1 << 13
#: A row's residual and the row itself are summed in one number, the rows below this unit.
UNIT = 2.0 ** 17
#: Steps of the residuals' grid in 1.
GRID = 2.0 ** 16
#: Trees between two checkpoints of the rows, which keep the lineage short.
RENEW = 50
NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double, "
         "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


class Tree:
    """One tree by heap position: the children of node i are 2 i + 1 and 2 i + 2. A row goes right if low < code <= high."""

    def __init__(self, depth: int):
        size = (2 << depth) - 1
        self.feature, self.low, self.high = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.slot, self.threshold, self.gain = np.full(size, -1), np.zeros(size), np.full(size, -1.0)
        self.rows, self.weight, self.total = np.zeros(size), np.zeros(size), np.zeros(size)

    @property
    def value(self) -> np.ndarray:
        return self.total / np.maximum(self.weight, 1e-300)

    def parts(self, codes: "Codes", levels: int, node: int = 0, rows=True):
        """The nodes that rows reach after ``levels`` splits, each with a mask of its rows."""
        if not levels or self.feature[node] < 0:
            yield node, rows
            return
        code, low, high = codes.of(self.feature[node]), int(self.low[node]), int(self.high[node])
        # A number's upper limit is above every code; a level has no other code within its limits.
        right = (code == high if high - low == 1 else code > low) & rows
        yield from self.parts(codes, levels - 1, 2 * node + 1, right ^ rows)
        yield from self.parts(codes, levels - 1, 2 * node + 2, right)


class Layout:
    """Which features share a code: (first, second or None, bits of the second)."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes, self.pairs, self.place, f = list(sizes), [], {}, 0
        while f < len(self.sizes):
            bits = int(self.sizes[f + 1] - 1).bit_length() if f + 1 < len(self.sizes) else 0
            both = f + 1 < len(self.sizes) and self.sizes[f] << bits <= MOST_CELLS
            self.place[f] = len(self.pairs), True
            if both:
                self.place[f + 1] = len(self.pairs), False
            self.pairs.append((f, f + 1, bits) if both else (f, None, 0))
            f += 2 if both else 1

    def join(self, codes: List[np.ndarray]) -> np.ndarray:
        return np.array([codes[a] if b is None else (codes[a] << bits) + codes[b] for a, b, bits in self.pairs]).astype(np.uint16)


class Codes:
    """A block's shared codes."""

    def __init__(self, layout: Layout, shared: np.ndarray):
        self.layout, self.shared = layout, shared

    def of(self, feature: int) -> np.ndarray:
        at, first = self.layout.place[int(feature)]
        bits = self.layout.pairs[at][2]
        return self.shared[at] >> bits if first else self.shared[at] & ((1 << bits) - 1)


def _coder(cuts: List[np.ndarray], levels: Sequence[int], layout: Layout):
    """Encoded rows as blocks of codes: numbers by their cuts, one-hot slots by their level."""
    def code(x):
        out = [np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)]
        at = len(cuts)
        for n in levels:
            own = x[:, at:at + n]
            out.append(np.where(own.any(axis=1), own.argmax(axis=1), n) if n else np.zeros(len(x), int))
            at += n
        return layout.join(out)

    def run(batches):
        held, rows = [], 0

        def blocks(last):
            nonlocal held, rows
            codes, keys, labels = (np.concatenate(parts, axis=-1) for parts in zip(*held))
            whole = rows if last else rows - rows % BLOCK
            for i in range(0, whole, BLOCK):
                own = slice(i, min(i + BLOCK, whole))
                yield pa.RecordBatch.from_pydict({"codes": [codes[:, own].tobytes()], "keys": [keys[own].tobytes()], "labels": [labels[own].tobytes()]})
            held, rows = [(codes[:, whole:], keys[whole:], labels[whole:])], rows - whole

        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.asarray(batch.column("x").flatten()).reshape(batch.num_rows, -1)
            held.append((code(x), np.asarray(batch.column("key")).view(np.uint32), np.asarray(batch.column("y")) == 1))
            rows += batch.num_rows
            if rows >= BLOCK:
                yield from blocks(False)
        if rows:
            yield from blocks(True)
    return run


def _unpack(r):
    keys = np.frombuffer(r["keys"], np.uint32)
    return np.frombuffer(r["codes"], np.uint16).reshape(-1, len(keys)), keys, np.frombuffer(r["labels"], bool), np.zeros(len(keys), np.float32)


def _counter(tree: Tree, level: int, wanted: List[int], layout: Layout, width: int, first: bool, odd: int, share: float, positive_weight: float):
    """Per wanted node, feature and code: rows, positives and the sum of weighted residuals."""
    def run(blocks):
        total = np.zeros((3, len(wanted), len(layout.sizes), width))
        for shared, keys, labels, margin in blocks:
            drawn = keys * np.uint32(odd) >> np.uint32(8) < share * (1 << 24)
            parts = {node: np.flatnonzero(rows & drawn) for node, rows in tree.parts(Codes(layout, shared), level) if node in wanted}
            # Rows of a node stay together, so that its sums stay in cache.
            parts = [parts.get(node, np.empty(0, np.int64)) for node in wanted]
            use, node = np.concatenate(parts), np.repeat(np.arange(len(wanted)), [len(p) for p in parts])
            y = labels[use]
            sign = np.where(y, 1.0, -1.0)
            pull = sign if first else 4 * sign / (1 + np.exp(np.clip(2 * sign * margin[use], -500, 500)))
            pull = np.rint(pull * np.where(y, positive_weight, 1.0) * GRID)
            positive = np.flatnonzero(y)
            # Whole numbers are exact up to 2 ** 53.
            together = len(use) < UNIT and np.abs(pull).sum() < 2.0 ** 53 / UNIT - 1
            both = pull * UNIT + 1 if together else None
            bases = {}
            for (a, b, bits), code in zip(layout.pairs, shared):
                cells = layout.sizes[a] << bits
                code = code.take(use)
                if cells not in bases:
                    bases[cells] = node * cells
                cell = bases[cells] + code
                for f, own in ((a, code[positive] >> bits), (b, code[positive] & ((1 << bits) - 1))):
                    if f is not None:
                        total[1, :, f] += np.bincount(node[positive] * width + own, minlength=len(wanted) * width).reshape(-1, width)
                for i, weights in ((2, both),) if together else ((0, None), (2, pull)):
                    sums = np.bincount(cell, weights, len(wanted) * cells).astype(float, copy=False).reshape(len(wanted), layout.sizes[a], -1)
                    for f, own in ((a, sums @ np.ones(1 << bits)), (b, sums.sum(axis=1))):
                        if f is None:
                            continue
                        own = own[:, :layout.sizes[f]]
                        if together:
                            pulls = np.floor(own / UNIT)
                            total[0, :, f, :layout.sizes[f]] += own - pulls * UNIT
                            own = pulls
                        total[i, :, f, :layout.sizes[f]] += own
        yield total
    return run


def _split(tree: Tree, nodes: List[int], counts: np.ndarray, drawn: np.ndarray, cuts: List[np.ndarray], levels: Sequence[int], positive_weight: float) -> List[int]:
    """Split ``nodes`` where the weighted variance drops most, by the drawn slots only; returns those that were split."""
    numeric, width = len(cuts), counts.shape[-1]
    part = counts.copy()
    part[:, :, :numeric] = part[:, :, :numeric].cumsum(axis=-1)
    allowed = np.zeros(part.shape[1:], bool)
    allowed[:, :numeric] = drawn[:, :numeric, None]
    first = numeric + np.concatenate([[0], np.cumsum(levels)]).astype(int)
    for i, n in enumerate(levels):
        allowed[:, numeric + i, :n] = drawn[:, first[i]:first[i] + n]
    whole = counts[:, :, 0].sum(axis=-1)[:, :, None, None]
    rest = whole - part
    weigh = lambda c: c[0] + (positive_weight - 1) * c[1]
    square = lambda c: (c[2] / GRID) ** 2 / np.maximum(weigh(c), 1e-300)
    gain = np.where(allowed & (part[0] > 0) & (rest[0] > 0), square(part) + square(rest) - square(whole), -1.0).reshape(len(nodes), -1)
    split = []
    for k, (node, best) in enumerate(zip(nodes, gain.argmax(axis=1))):
        f, code = divmod(int(best), width)
        weight = float(weigh(whole)[k, 0, 0])
        if node == 0:
            tree.rows[0], tree.weight[0], tree.total[0] = whole[0, k, 0, 0], weight, whole[2, k, 0, 0] / GRID
        if gain[k, best] <= 1e-9 * max(weight, 1.0):
            continue
        tree.feature[node], tree.gain[node] = f, gain[k, best] / weight
        sides = [part[:, k, f, code], rest[:, k, f, code]]
        if f < numeric:
            tree.low[node], tree.high[node], tree.slot[node], tree.threshold[node] = code, width, f, cuts[f][code]
        else:
            tree.low[node], tree.high[node], tree.slot[node], tree.threshold[node] = code - 1, code, first[f - numeric] + code, 0.5
            sides.reverse()
        for child, side in zip((2 * node + 1, 2 * node + 2), sides):
            tree.rows[child], tree.weight[child], tree.total[child] = side[0], weigh(side), side[2] / GRID
        split.append(node)
    return split


def _saved_nodes(number: int, tree: Tree) -> list:
    """The tree's nodes as MLlib saves them, numbered from the root down and left to right.

    Squares of residuals aren't counted, so a node's impurity reads 0; importance needs only gains and weights.
    """
    rows = []

    def walk(node):
        at = len(rows)
        rows.append(None)
        inner = tree.feature[node] >= 0
        left, right = (walk(2 * node + 1), walk(2 * node + 2)) if inner else (-1, -1)
        weight, total, value = (float(v[node]) for v in (tree.weight, tree.total, tree.value))
        rows[at] = (number, (at, value, 0.0, [weight, total, total * value], int(tree.rows[node]), float(tree.gain[node]), left, right,
                             (int(tree.slot[node]), [float(tree.threshold[node])] if inner else [], -1)))
        return at

    walk(0)
    return rows


def _as_model(spark: SparkSession, estimator: GBTClassifier, trees: List[Tree], slots: int) -> GBTClassificationModel:
    """The trees as MLlib's own model, loaded from its format for saved models."""
    path = work_dir(spark, "stages", "boosted-trees", uuid.uuid4().hex)
    params = {p.name: v for p, v in estimator.extractParamMap().items()}

    def about(kind, uid, names, **more):
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "uid": uid,
                           "paramMap": {k: params[k] for k in names if k in params}, "defaultParamMap": {}, **more})

    of_tree = about("regression.DecisionTreeRegressionModel", f"dtr_{uuid.uuid4().hex[:12]}", ("featuresCol", "labelCol", "maxBins", "maxDepth", "predictionCol", "seed"))
    whole = about("classification.GBTClassificationModel", estimator.uid, params, numFeatures=slots, numTrees=len(trees))
    rate = estimator.getStepSize()
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame([(i, of_tree, rate if i else 1.0) for i in range(len(trees))], "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame([n for i, t in enumerate(trees) for n in _saved_nodes(i, t)], NODES).coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


def fit_boosted(rows: DataFrame, estimator: GBTClassifier, levels: Sequence[int], positive_weight: float = 1.0) -> GBTClassificationModel:
    """Fit ``estimator``'s settings on encoded ``rows`` (its features and label), positives weighing ``positive_weight``.

    The last slots are one-hot: ``levels`` has how many belong to each nominal feature.
    """
    ship_by_value(sys.modules[__name__])
    spark, levels = rows.sparkSession, list(levels)
    seed, depth, bins = estimator.getSeed(), estimator.getMaxDepth(), estimator.getMaxBins()
    data = rows.select(vector_to_array(estimator.getFeaturesCol()).alias("x"), F.col(estimator.getLabelCol()).cast("int").alias("y"))
    slots = rows.schema[estimator.getFeaturesCol()].metadata.get("ml_attr", {}).get("num_attrs") or len(data.first()["x"])
    numeric = slots - sum(levels)
    steps = [i / bins for i in range(1, bins)]
    found = data.agg(*[F.percentile_approx(F.col("x")[i], steps, 10_000).alias(f"_{i}") for i in range(numeric)]).first()
    cuts = [np.unique(np.array(c, float)) for c in found]
    width = max([bins, *[n + 1 for n in levels]])
    layout = Layout([len(c) + 1 for c in cuts] + [n + 1 for n in levels])
    blocks = data.withColumn("key", F.hash("x", "y")).mapInArrow(_coder(cuts, levels, layout), "codes binary, keys binary, labels binary")
    # Coded rows are small: one task per core holds its share, and no job runs in several waves.
    state = blocks.rdd.coalesce(spark.sparkContext.defaultParallelism).map(_unpack).persist(StorageLevel.MEMORY_AND_DISK)
    share = estimator.getFeatureSubsetStrategy()
    taken = slots if share in ("all", "auto") else max(1, int(np.ceil(float(share) * slots)))
    trees, before = [], None
    for number in range(estimator.getMaxIter()):
        rng = np.random.default_rng([seed % (1 << 32), number])
        odd = int(rng.integers(1 << 31)) * 2 + 1
        tree, nodes, wanted, known = Tree(depth), [0], [0], {}
        for level in range(depth):
            job = _counter(tree, level, wanted, layout, width, number == 0, odd, estimator.getSubsamplingRate(), positive_weight)
            total = sum(state.mapPartitions(job).collect())
            if before is not None:
                before.unpersist()
                before = None
            counted = {node: total[:, i] for i, node in enumerate(wanted)} if np.ndim(total) else {}
            for node in nodes:
                if node not in counted:
                    # The sibling was counted: an odd position is a left child.
                    counted[node] = known[(node - 1) // 2] - counted[node + 1 if node % 2 else node - 1]
            drawn = rng.random((len(nodes), slots)).argsort(axis=1) < taken
            split = _split(tree, nodes, np.stack([counted[n] for n in nodes], axis=1), drawn, cuts, levels, positive_weight)
            known = counted
            nodes = [child for n in split for child in (2 * n + 1, 2 * n + 2)]
            wanted = [min(2 * n + 1, 2 * n + 2, key=lambda c: tree.rows[c]) for n in split]
            if not split:
                break
        trees.append(tree)
        before, state = state, state.map(_adder(tree, depth, layout, estimator.getStepSize() if number else 1.0)).persist(StorageLevel.MEMORY_AND_DISK)
        if len(trees) % RENEW == 0:
            state.checkpoint()
    for kept in (before, state):
        if kept is not None:
            kept.unpersist()
    return _as_model(spark, estimator, trees, slots)


def _adder(tree: Tree, depth: int, layout: Layout, rate: float):
    """Add a tree's values to the rows' margins."""
    def run(block):
        shared, keys, labels, margin = block
        # Ends are numbered, so that a row's value is looked up once.
        values, end = [], np.zeros(len(keys), np.uint8 if depth <= 8 else np.uint32)
        for node, rows in tree.parts(Codes(layout, shared), depth):
            end += rows * end.dtype.type(len(values))
            values.append(rate * tree.value[node])
        return shared, keys, labels, margin + np.array(values, np.float32).take(end)
    return run
