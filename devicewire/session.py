"""Session settings and the shared work folder.

Jobs that write tables, topics or streaming checkpoints place them under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared by
all executors.  Only a local session without that setting gets a private
folder, so tests and single-machine runs work out of the box.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hours and days of publish time are defined in UTC; Spark truncates and
    formats timestamps in the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, topics and checkpoints of this session."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        _CHECKPOINT_KEY, None
    )
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor shares"
        )
    root = tempfile.mkdtemp(prefix="devicewire-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`work_root` for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder, on any Hadoop file system."""
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` (and its parents) when it does not exist yet."""
    hadoop_path, fs = _filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def claim_file(spark: SparkSession, path: str) -> bool:
    """Create the empty file ``path``; False when it exists already."""
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.createNewFile(hadoop_path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in folder ``path``; none when it does not exist."""
    hadoop_path, fs = _filesystem(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
