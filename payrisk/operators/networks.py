"""Connected components of links between accounts, without any task that sees a whole component."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import work_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` from files in the shared folder, so that later steps don't start from scratch."""
    path = work_dir(df.sparkSession, "networks", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """(account, network_id) for each account in ``links`` (a, b): the lowest account it is connected to.

    Alternates two steps until nothing changes: every account ties its higher neighbours to the
    lowest one it knows, then ties itself and its lower neighbours to that one. Links stay as
    many as they were, and long chains shrink by half or more each time.
    """
    accounts = links.select(F.explode(F.array("a", "b")).alias("account")).where("account is not null").distinct()
    ties = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        ties = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = ties.groupBy("a").agg(F.min("b").alias("low"))
        lower = ties.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ties = _stored(lower.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = ties.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    found = ties.select(F.col("a").alias("account"), F.col("b").alias("low"))
    return accounts.join(found, "account", "left").select("account", F.coalesce("low", "account").alias("network_id"))
