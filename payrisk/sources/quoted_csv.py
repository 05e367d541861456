"""Records of large CSV files whose quoted fields may hold line breaks, read by many tasks per file.

A line break ends a record only if an even number of quotes stands before it. Each block of a
file counts its quotes and, for either parity that may reach it, the records that start in it. A running
sum over that small table tells every block its parity and its first record's number. Each
task then puts its own records together; only those that cross into another block are joined after.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import ship_by_value


def _runs(batch: pa.RecordBatch):
    """(start, end) of the rows of each block in a batch."""
    blocks, files = np.asarray(batch.column("block")), batch.column("file").dictionary_encode().indices.to_numpy()
    cuts = np.flatnonzero(np.concatenate([[True], (blocks[1:] != blocks[:-1]) | (files[1:] != files[:-1])])) if len(blocks) else []
    return zip(cuts, [*cuts[1:], len(blocks)])


def _count(batches):
    """Per block: its quotes, and how many lines follow an even and an odd number of them."""
    found = {}
    for batch in batches:
        quotes = np.asarray(batch.column("quotes"))
        for a, b in _runs(batch):
            key = batch.column("file")[a].as_py(), batch.column("block")[a].as_py()
            total, even, odd = found.get(key, (0, 0, 0))
            before = (total + np.cumsum(quotes[a:b]) - quotes[a:b]) % 2
            found[key] = total + int(quotes[a:b].sum()), even + int((before == 0).sum()), odd + int(before.sum())
    if found:
        yield pa.RecordBatch.from_pydict({"file": [k[0] for k in found], "block": [k[1] for k in found],
                                          **{c: [v[i] for v in found.values()] for i, c in enumerate(("quotes", "even", "odd"))}})


def _assemble(starts: dict):
    """Records from lines. A piece of one that another block begins or ends is marked as not whole."""
    def run(batches):
        key, number, inside, lines = None, 0, False, []
        out = []

        def end(whole):
            if lines:
                out.append((key[0], number, key[1], "\n".join(lines), whole and not carried))

        def send():
            columns = zip(*out) if out else [()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()))],
                                              ["file", "number", "block", "record", "whole"])

        carried = False
        for batch in batches:
            values, quotes = batch.column("value").to_pylist(), np.asarray(batch.column("quotes"))
            for a, b in _runs(batch):
                new = batch.column("file")[a].as_py(), batch.column("block")[a].as_py()
                if new != key:
                    end(not inside)
                    key, lines = new, []
                    number, inside = starts[key]
                    # A block that starts inside a record goes on with the one before its own first.
                    carried, number = inside, number - 1
                for value, n in zip(values[a:b], quotes[a:b]):
                    if not inside:
                        end(True)
                        lines, carried, number = [], False, number + 1
                    lines.append(value)
                    inside ^= bool(n % 2)
            yield send()
            out.clear()
        end(not inside)
        yield send()
    return run


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, number, record) for every record of the files at ``path``, headers included.

    ``number`` counts from 0 in each file, whatever the number of tasks. Records keep their
    quotes and inner line breaks. Empty lines outside quotes are records too.
    """
    ship_by_value(sys.modules[__name__])
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
                        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("long").alias("quotes"))
    blocks = lines.drop("value").mapInArrow(_count, "file string, block long, quotes long, even long, odd long").collect()
    # One entry per block of some hundred megabytes.
    starts, file, number, inside = {}, None, 0, False
    for r in sorted(blocks):
        if r["file"] != file:
            file, number, inside = r["file"], 0, False
        starts[r["file"], r["block"]] = (number, inside)
        number += r["odd"] if inside else r["even"]
        inside ^= bool(r["quotes"] % 2)
    pieces = lines.mapInArrow(_assemble(starts), "file string, number long, block long, record string, whole boolean")
    joined = pieces.where("not whole").groupBy("file", "number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "record"))), lambda p: p["record"]), "\n").alias("record"))
    return pieces.where("whole").select("file", "number", "record").unionByName(joined)
