"""Session helpers: shared working folders and sensible defaults.

Jobs that must cut lineage or persist intermediate tables (model bundles,
streaming state, ingest checkpoints) write below the folder the cluster names
in ``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes written state with it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jsc_dir.get() if jsc_dir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root, named by ``parts``."""
    return "/".join([checkpoint_root(spark), "payrisk", *parts])


def data_key(path: str) -> str:
    """Short stable name for a data folder, used to keep per-dataset state apart."""
    return hashlib.sha1(os.path.abspath(path).encode("utf-8")).hexdigest()[:12]


def reports_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the jobs over ``data_dir`` leave their evidence tables."""
    return work_dir(spark, "reports", data_key(data_dir))


def ship_by_value(module) -> None:
    """Serialise a module's functions with the task instead of importing them on workers.

    Python workers then need no installed copy of this package for the few
    Arrow-batched functions that run there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
