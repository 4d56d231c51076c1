"""Exactly-once sinks for micro-batch streams.

``KeyedTable`` is an upsert table kept as Parquet: every micro-batch writes its
changed rows to its own folder, named after the batch id. Replaying a batch
after a failure overwrites that folder, so retries never duplicate rows, and
readers take, per key, the row of the latest batch, starting from the newest
compacted copy of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH = "batch"
UPTO = "upto"
STATE_STORE = "spark.sql.streaming.stateStore"
# Starts the stored names of columns that are totalled over batches.
ADDED = "added_"


class KeyedTable:
    """A Parquet upsert table: per key, the row of the most recent batch wins.

    Layout: ``<path>/log/batch=<id>`` holds each batch's changed rows and
    ``<path>/base/upto=<id>`` a full copy of the table as of batch ``<id>``,
    written every ``compact_every`` batches. Readers take the newest base and
    only the batches after it, so a read costs the table plus recent changes,
    not the whole history. Nothing is deleted; older folders are just no
    longer read.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def _log(self, batch_id: int) -> str:
        return f"{self.path}/log/{BATCH}={batch_id:020d}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(self._log(batch_id))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self._rows(spark, before=batch_id + 1).write.mode("overwrite").parquet(
                f"{self.path}/base/{UPTO}={batch_id:020d}")

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch was committed; one stopped half-way does not count."""
        marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/log/{BATCH}=*/_SUCCESS")
        fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.globStatus(marks))

    def _latest_base(self, spark: SparkSession, before: int | None) -> int | None:
        """The newest complete base strictly before ``before`` (any when None)."""
        sc = spark.sparkContext
        root = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/base")
        fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        best = None
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith(UPTO + "="):
                continue
            upto = int(name.split("=", 1)[1])
            done = fs.exists(sc._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if done and (before is None or upto < before) and (best is None or upto > best):
                best = upto
        return best

    def written(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Every row that batches (before ``before``, when given) have written, as it is."""
        log = spark.read.parquet(f"{self.path}/log")
        return (log if before is None else log.where(F.col(BATCH) < F.lit(before))).drop(BATCH)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current rows: the latest version of every key, or the totals of its counts
        (only batches before ``before`` when given, so a replayed batch never sees itself)."""
        rows = self._rows(spark, before)
        return rows.select(*self.keys, *[F.col(c).alias(c.removeprefix(ADDED))
                                         for c in rows.columns if c not in self.keys])

    def _rows(self, spark: SparkSession, before: int | None) -> DataFrame:
        """The current rows under their stored names."""
        log = spark.read.parquet(f"{self.path}/log")
        values = [c for c in log.columns if c not in self.keys and c != BATCH]
        if before is not None:
            log = log.where(F.col(BATCH) < F.lit(before))
        upto = self._latest_base(spark, before)
        if upto is not None:
            base = (spark.read.parquet(f"{self.path}/base/{UPTO}={upto:020d}")
                    .withColumn(BATCH, F.lit(upto)))
            log = log.where(F.col(BATCH) > F.lit(upto)).unionByName(
                base.select(*log.columns))
        if values and all(c.startswith(ADDED) for c in values):
            return log.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("__row"))
        return latest.select(*self.keys, *[F.col("__row." + c).alias(c) for c in values])

    def add_counts(self, counts: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to those of the same keys.

        Only the batch's own counts are written; readers total them. So a batch costs what
        it brings, not what the table holds, and replaying it after a failure overwrites
        its counts with the same ones.
        """
        self.write_batch(counts.select(*self.keys, *[
            F.col(c).alias(ADDED + c) for c in counts.columns if c not in self.keys]), batch_id)


def run_available(writer: DataStreamWriter, checkpoint: str,
                  path: str | None = None) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on local disk with bounded memory,
    not in the heap. A state store that the session already chose is kept."""
    provider = f"{STATE_STORE}.providerClass"
    chosen = {} if spark.conf.get(provider, None) else {
        provider: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true"}
    before = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def for_each_batch(handler: Callable[[DataFrame, int], None],
                   reduce: Callable[[DataFrame], DataFrame] | None = None,
                   ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that persists the batch once before handing it on.

    With ``reduce`` the handler gets what that makes of the batch; the batch is then read
    once, and only the reduced rows are kept.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        kept = (batch if reduce is None else reduce(batch)).persist()
        try:
            handler(kept, batch_id)
        finally:
            kept.unpersist()
    return run
