"""Where jobs put intermediate tables, and how they cut lineage.

Intermediate results go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder, so
that a lost executor cannot take a materialised step with it. Only a
``local[...]`` session without a configured folder gets a private one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="climetric-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/climetric/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder.

    The returned DataFrame reads that table, so its lineage is cut and a lost
    executor cannot force a recomputation. One job writes it; reading it back
    costs a footer scan.
    """
    return materialize_counted(df, name)[0]


def materialize_counted(df: DataFrame, name: str = "stage") -> tuple[DataFrame, int]:
    """``materialize``, also returning the row count observed while writing."""
    stored, rows, _ = materialize_measured(df, name)
    return stored, rows


def materialize_measured(df: DataFrame, name: str = "stage") -> tuple[DataFrame, int, int]:
    """``materialize``, also returning the row count and about how many bytes the rows take
    in memory: 8 for every value, and the length of texts."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    seen = Observation(f"{name}-rows-{uuid.uuid4().hex}")
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)).cast("long")
             for f in df.schema.fields if isinstance(f.dataType, StringType)]
    length = sum(texts, F.lit(8 * len(df.columns)).cast("long"))
    df.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(length).alias("bytes")).write.parquet(path)
    return spark.read.parquet(path), int(seen.get["rows"]), int(seen.get["bytes"] or 0)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a write to a table's folder was ever committed; a first write that was
    stopped half-way leaves a folder that is not a table yet."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
