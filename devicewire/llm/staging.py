"""Intermediate tables of one run, kept where every executor can read them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from devicewire.session import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_scopes: list[list["Staging"]] = []


@contextmanager
def cleared_after() -> Iterator[None]:
    """Delete the tables that operators write in this block once it ends.

    Whatever the block computes must be stored by then.
    """
    made: list[Staging] = []
    _scopes.append(made)
    try:
        yield
    finally:
        _scopes.remove(made)
        for stage in made:
            stage.drop(*stage._made)


class Staging:
    """Tables written under a fresh folder of ``spark.checkpoint.dir``.

    A written table cuts the lineage: if an executor is lost later, only the
    steps after the table run again.  The shuffle files of the step that wrote
    it are no longer needed, so Spark is told to remove them.  Tables that a
    lazy result still reads stay, unless :func:`cleared_after` says when it is stored.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._made: set[str] = set()
        if _scopes:
            _scopes[-1].append(self)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored rows."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables this run wrote and no longer reads."""
        for name in names:
            if name not in self._made:
                raise ValueError(f"{name} is not a table of this run")
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(name)
