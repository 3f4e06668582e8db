"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins and shuffle
# partition counts at run time; UTC keeps instant-to-date conversions stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetcrumbs",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put their stores, stream checkpoints and lineage cuts under it, so
    that every executor can read what another one wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-machine session: its own scratch folder is shared by all its tasks.
        root = tempfile.mkdtemp(prefix="fleetcrumbs-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``kind``."""
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, kind: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This fixes a result before it is appended to a table it was compared
    with, and cuts the lineage so a lost executor does not force the whole
    plan to be recomputed.  Unlike ``checkpoint()`` on an unpersisted frame,
    the plan runs once.
    """
    path = scratch_path(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_together(*actions, max_workers: int = 4) -> list:
    """Run independent Spark actions as concurrent jobs and return their results.

    The jobs share the cluster; running them side by side overlaps their
    scheduling and small final stages.  The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
