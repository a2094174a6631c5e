"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and partition counts at
# run time, splits skewed join partitions, and turns small join sides into broadcasts only
# after their real size is known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "barwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so lineage cuts and
    job outputs survive the loss of an executor. Only when the session leaves it unset (a
    local run or a test) is a private folder created and registered instead.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="barwise-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a plan's lineage by a reliable checkpoint in the shared checkpoint folder.

    Used where an expensive intermediate (a Python pass, say) feeds several branches: it is
    computed once, and a lost executor re-reads it instead of recomputing the whole chain.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Grouped Arrow functions are pickled with references to this package's helpers, so the
    workers must be able to import it. When the package is not installed on the cluster,
    its source is zipped once per application and distributed with ``addPyFile``, exactly
    as ``spark-submit --py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        _SHIPPED.add(app)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="barwise-lib-"), "barwise.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
