"""Where jobs keep state that must survive executor loss.

Checkpoints, streaming progress, landed objects and written tables go under
the shared folder the cluster names in ``spark.checkpoint.dir``.  The setting
is read from the session; only a local-mode session without one (tests,
a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Folders of tables that this process stored, by their random last part.
_stored: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, as a URI or path."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # A checkpoint dir set by the application: Spark adds a random child folder.
        return current.rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    local = tempfile.mkdtemp(prefix="firegrid-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, writing under the shared folder."""
    shared_dir(spark)


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/firegrid/{purpose}/{uuid.uuid4().hex}"


def store(df: DataFrame, purpose: str, options: dict | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder of the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` (the stored copy survives
    executor loss), with a columnar, vectorised write and read.  ``options`` go
    to the Parquet writer.
    """
    path = run_dir(df.sparkSession, f"stored/{purpose}")
    df.write.mode("errorifexists").options(**(options or {})).parquet(path)
    _stored[path.rsplit("/", 1)[-1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Free the disk of each query's shuffles when it ends, for tables that are stored and not computed again."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``store`` made in this process, once nothing reads them any more."""
    for df in tables:
        for name in {file.rsplit("/", 2)[-2] for file in df.inputFiles()}:
            if path := _stored.pop(name, None):
                target = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
