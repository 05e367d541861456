"""Find documents in flat token files that have no index.

Files hold nothing but token ids of fixed width, with a separator after each document.
Blocks of a file are searched side by side; a prefix scan over one row per block then
tells each block where the document that reaches into it began. The separators' places
never leave their block.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.staging import stage
from payrisk.session import ship_by_value

#: Tokens in a block.
BLOCK = 4 << 20


def _search(separator: int, width: int):
    """The separators' places in each block, read straight from its part of the file."""
    def run(batches):
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                uri = "file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path
                store, name = fs.FileSystem.from_uri(uri)
                with store.open_input_file(name) as f:
                    f.seek(block * BLOCK * width)
                    data = f.read(BLOCK * width)
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends = np.flatnonzero(ids == separator) + block * BLOCK
                yield pa.RecordBatch.from_pydict({"path": [path], "block": [block], "ends": [ends.tolist()]},
                                                 pa.schema([("path", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))]))
    return run


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2) -> DataFrame:
    """One row per document of the files in ``folder``: path, document (from 0), start, n_tokens.

    ``width`` is the bytes of a little-endian id. n_tokens leaves the separator out.
    Two separators in a row enclose an empty document; tokens after the last separator
    are a document too. Empty files have none, and a torn last id is ignored.
    """
    ship_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / BLOCK))).alias("block"))
    blocks = blocks.repartition("path", "block")
    found = stage(blocks.mapInArrow(_search(separator, width), "path string, block long, ends array<long>"), "separators")
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    # The scan sees two numbers of each block, so a file of any size is light work for its one task.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = found.select("path", "block", last.alias("last"), F.size("ends").alias("n")).join(files, "path").select(
        "path", "block", "tokens", F.coalesce(F.last("last", ignorenulls=True).over(before) + 1, F.lit(0)).alias("begun"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    scan = found.join(offsets, ["path", "block"])
    # The last block also ends what no separator ends.
    final = (F.col("block") == F.floor((F.col("tokens") - 1) / BLOCK)) & (F.coalesce(last + 1, F.col("begun")) < F.col("tokens"))
    ends = F.when(final, F.array_append("ends", F.col("tokens"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("begun"), F.transform("ends", lambda e: e + 1))
    return scan.withColumn("all", ends).withColumn("starts", starts).select(
        "path", "earlier", "starts", F.posexplode("all").alias("i", "end")).select(
        "path", (F.col("earlier") + F.col("i")).alias("document"), F.col("starts")[F.col("i")].alias("start"),
        (F.col("end") - F.col("starts")[F.col("i")]).alias("n_tokens"))
