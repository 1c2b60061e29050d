"""Output tables and the shared working folder.

Feature tables are written as new Parquet tables and never overwrite an
existing path. Intermediate results that later steps read back (and
streaming state) live under the cluster's shared checkpoint folder, which
is taken from the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_new_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as an unpartitioned Parquet table; fail if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def reload_table(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by :func:`write_new_table`."""
    return spark.read.parquet(path)


def try_read(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet folder, or return None when it does not exist yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the relation, raising if the path is missing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming checkpoints.

    Uses the session's checkpoint folder. Only a local-mode session without
    one (a developer machine or a unit test) gets a private temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server's checkpoint folder applies
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    configured = sc.getCheckpointDir() or configured
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="wallscope-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors "
        "(for example on HDFS or object storage)"
    )


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STORED: set[str] = set()  # folders that store() made in this process


def store(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    Cuts the lineage: steps that build on the result never compute ``df``
    again, also after an executor is lost. Spark knows the written size, so it
    broadcasts small tables on its own and splits skewed joins of large ones.
    The shuffle files of this step are no longer needed then and are removed.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    _STORED.add(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the table behind the result of :func:`store`, once nothing reads it any more."""
    folders = {f.rpartition("/")[0] for f in df.inputFiles()}
    for path in [p for p in _STORED if any(f.endswith(p.split(":", 1)[-1]) for f in folders)]:
        jvm = df.sparkSession.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _STORED.remove(path)


#: Session setting: the folder for tables that jobs write besides returning a result.
OUTPUT_DIR = "spark.wallscope.output.dir"


def output_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` writes its tables: its folder under :data:`OUTPUT_DIR`, or a new working folder if that is unset.

    With the setting, a resumable job finds what an earlier run completed.
    """
    folder = spark.conf.get(OUTPUT_DIR, None)
    return f"{folder.rstrip('/')}/{job}" if folder else fresh_dir(spark, job)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/wallscope/{label}-{uuid.uuid4().hex}"
