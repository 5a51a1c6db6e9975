"""Where jobs write tables and checkpoints.

Written tables and streaming checkpoints go under the folder the cluster
names in ``spark.checkpoint.dir``: a shared, reliable location that
survives executor loss. A session without that setting gets a private
folder only when Spark runs in local mode; on a cluster the setting is
required, because a machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, creating a local one if allowed."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # The context reports the folder it created inside the setting.
            root = os.path.dirname(root.rstrip("/"))
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "that every executor can read and write")
    root = tempfile.mkdtemp(prefix="tickwatch-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Look up the files of a read in a few tasks per core; Spark's default is a task for each file, up to 10,000."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    old = spark.conf.get(key)
    spark.conf.set(key, str(min(int(old), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, old)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs with pandas steps call this before planning them; the archive is
    distributed by Spark like ``--py-files``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    # Stateful streaming processors are unpickled by a runner that does not
    # see added files, so this package's code also travels by value.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["tickwatch"])
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tickwatch-lib-")
    archive = os.path.join(out_dir, "tickwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def stage(df, name: str):
    """Write ``df`` as a Parquet table under the work root and read it back.

    This cuts the lineage at a shared, reliable location (a lost executor
    does not send the job back to the raw records) and computes the rows
    once; ``DataFrame.checkpoint`` would compute them twice unless cached.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
