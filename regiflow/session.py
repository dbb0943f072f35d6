"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that write intermediate tables or stream checkpoints put them under the
folder that the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent (a laptop or a test) is a private folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "regiflow", master: str | None = None, partitions: int = 8) -> SparkSession:
    """Return a session with the settings these jobs rely on.

    ANSI mode stays on; parsers use ``try_*`` functions. AQE coalesces small
    shuffles and splits skewed join partitions at run time. Stream state is
    kept in RocksDB so that per-party state need not fit in executor heap.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (the newest response per party) lives in RocksDB, off the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh folder for one job run under the shared checkpoint folder.

    The folder is unique per call, so reruns never collide and nothing has to
    be deleted first.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that every executor shares")
        # A single-machine session: a private folder is shared by all its tasks.
        base = tempfile.mkdtemp(prefix="regiflow-")
        spark.conf.set(_CHECKPOINT_KEY, base)
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "regiflow", f"{name}-{uuid.uuid4().hex[:12]}")


def run_concurrently(actions: Sequence[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions as concurrent jobs from a few threads; the first failure is raised.

    Small jobs then overlap on the cluster instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]
