"""Session settings the jobs rely on, and the shared checkpoint folder.

The jobs do not build their own session; they run on whatever session the
caller has. :func:`recommended_conf` lists the settings they are tuned for
(adaptive execution with skew-join splitting, UTC timestamps), and
:func:`checkpoint_root` returns the shared folder named by
``spark.checkpoint.dir`` where iterative jobs cut lineage and stream jobs
keep their tables and checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). Only a ``local[...]`` session without the setting gets a
    fresh temporary folder; anywhere else the folder must be shared storage
    that every executor can reach, and its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to point at; its own
        # temporary folder is shared by all of its executor threads.
        root = tempfile.mkdtemp(prefix="circlegraph-checkpoints-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running iterative or stream jobs"
        )
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not sc_dir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Remembers the folders that :func:`stored` writes inside a ``with`` block, to delete them later.

    Delete them only after everything that reads them has been computed.
    """

    open_blocks: list[Scratch] = []

    def __init__(self) -> None:
        self.folders: list[str] = []

    def __enter__(self) -> Scratch:
        Scratch.open_blocks.append(self)
        return self

    def __exit__(self, *_: object) -> None:
        Scratch.open_blocks.remove(self)

    def delete(self, spark: SparkSession, but: int = 0) -> None:
        """Delete all folders except the newest ``but``."""
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        while len(self.folders) > but:
            path = jvm.org.apache.hadoop.fs.Path(self.folders.pop(0))
            path.getFileSystem(conf).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps read the stored rows, so an expensive pass runs once and a lost
    executor costs one read. The folder stays as long as its readers may need
    it: until a :class:`Scratch` block deletes it or the checkpoint folder is emptied.
    """
    path = scratch_path(df.sparkSession, name)
    for block in Scratch.open_blocks[-1:]:
        block.folders.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` under the shared checkpoint folder and drop its lineage.

    Used between steps of graph algorithms so plans stay small and a lost
    executor reads the last step again, not the input. Compressed columns take
    a fraction of the room of a checkpoint of rows, and the step runs once.
    """
    return stored(df, "step")


class Rounds:
    """Stores the table of every round of an iteration, and deletes those that later rounds don't read.

    The newest two stay, as a new round is compared with the one before it.
    """

    def __init__(self) -> None:
        self._made = Scratch()

    def store(self, df: DataFrame) -> DataFrame:
        with self._made:
            table = stored(df, "round")
        for block in Scratch.open_blocks[-1:]:
            block.folders.append(self._made.folders[-1])
        self._made.delete(df.sparkSession, but=2)
        return table
