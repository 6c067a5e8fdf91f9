"""Session construction and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every executor
and a restarted driver can see. A machine-local temporary folder is only used
when Spark runs in local mode and no checkpoint folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app_name: str = "aircast", **conf) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE on."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder set with setCheckpointDir).
    In local mode with nothing configured, a fresh temporary folder is set so
    ``DataFrame.checkpoint`` works; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aircast-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/aircast/{name}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path (any scheme) and the path as it wants it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder; none when it is missing."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears under its name only when complete; it must not exist yet."""
    fs, hpath = _file_system(spark, path)
    part = _file_system(spark, f"{path.rpartition('/')[0]}/part-{uuid.uuid4().hex}")[1]
    out = fs.create(part, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hpath) or not fs.rename(part, hpath):
        raise FileExistsError(f"another run wrote {path} first")


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Lines of a small text file."""
    return [r.value for r in spark.read.text(path).collect()]


def path_signature(spark: SparkSession, path: str) -> str:
    """A change marker of a file or folder tree: it covers every file's name, length and time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    count, mark = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{path}:{count}:{mark}"


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` once as Parquet under the shared folder and return a scan of it.

    Cuts lineage like ``checkpoint`` but computes the input a single time and
    keeps it columnar, so later steps prune columns and push filters.
    """
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
