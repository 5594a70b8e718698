"""An upsert store on plain files: a folder per hour and micro-batch, merged into snapshots, resolved on read.

A micro-batch writes its rows to ``<table>/period=<hour>/epoch=<batch id>`` and
replaces only these folders. A batch that is processed again after a failure or a
restart rewrites its own folders, so a replay never adds copies. The hour is that
of the rows' own time (``TIMES``), so whoever needs some hours reads only those,
however long the table's history is.

``compact`` merges the batches of an hour into one snapshot. Spark puts the file
``_SUCCESS`` into a folder when all of it is written, and a snapshot counts from
that moment on: readers then take it in place of the batches up to the one in its
name. A merge that stops before leaves a folder nobody reads. Nothing is deleted:
a reader that started earlier still finds its files, and batches that a snapshot
covers can be cleared by whatever keeps the storage tidy.

Rows have an ``id`` and a ``version`` that grows with what went into them. Reading
keeps, for every ``id``, the row with the largest version, so an old result that
is delivered again, under whatever batch id, never replaces a newer one.

With a transactional table format on the classpath the same rows can go to a
``MERGE INTO`` instead; the row ids are stable across runs for that reason.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD, EPOCH = "period", "epoch"
SNAPSHOTS = "_snapshots"  # Spark passes over folders with such names when it reads the table's own
TIMES = ("batch_start", "window_start", "arrived_at")
MERGE_AFTER = 30  # batches of an hour since its last snapshot


def hour_number(time: Column) -> Column:
    """Hours since 1970 (UTC); 0 for NULL."""
    return F.coalesce(F.floor(F.unix_micros(time) / F.lit(3_600_000_000)), F.lit(0)).cast("long")


def hour_of(rows: DataFrame) -> Column:
    """The hour that a row is filed under: that of the first column of ``TIMES`` it has, else 0."""
    time = next((c for c in TIMES if c in rows.columns), None)
    return hour_number(F.col(time)) if time else F.lit(0).cast("long")


def write_batch(rows: DataFrame, path: str, batch_id: int, hour: Column | None = None) -> None:
    """Replace the rows of ``batch_id`` in the table at ``path``."""
    (
        rows.withColumns({PERIOD: hour_of(rows) if hour is None else hour, EPOCH: F.lit(int(batch_id)).cast("long")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PERIOD, EPOCH)
        .parquet(path)
    )


def _names(spark: SparkSession, pattern: str, depth: int) -> list[list[str]]:
    """The last ``depth`` parts of every path that matches ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString().split("/")[-depth:] for status in found or ()]


def live_folders(spark: SparkSession, path: str, hours: Iterable[int] | None = None) -> tuple[dict[int, str], dict[int, list[int]]]:
    """What makes up the table: the newest snapshot of each hour, and the batches since then."""
    wanted = "*" if hours is None else "{%s}" % ",".join(map(str, hours))
    snapshots: dict[int, str] = {}
    for hour, name, _ in _names(spark, f"{path}/{SNAPSHOTS}/{wanted}/*/_SUCCESS", 3):
        snapshots[int(hour)] = max(name, snapshots.get(int(hour), ""))
    batches: dict[int, list[int]] = {}
    for period, epoch in _names(spark, f"{path}/{PERIOD}={wanted}/{EPOCH}=*", 2):
        hour, batch = int(period.split("=")[1]), int(epoch.split("=")[1])
        if hour not in snapshots or batch > int(snapshots[hour].split("-")[0]):
            batches.setdefault(hour, []).append(batch)
    return snapshots, batches


def _read(spark: SparkSession, path: str, schema: T.StructType | str, snapshots: dict[int, str], batches: dict[int, list[int]]) -> DataFrame:
    kind = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    kind = T.StructType([*kind.fields, T.StructField(EPOCH, T.LongType())])
    merged = [f"{path}/{SNAPSHOTS}/{hour}/{name}" for hour, name in snapshots.items()]
    single = [f"{path}/{PERIOD}={hour}/{EPOCH}={batch}" for hour, own in batches.items() for batch in own]
    parts = [spark.read.schema(kind).parquet(*merged)] if merged else []
    if single:
        with_hour = T.StructType([*kind.fields, T.StructField(PERIOD, T.LongType())])
        parts.append(spark.read.schema(with_hour).option("basePath", path).parquet(*single).select(*kind.names))
    if not parts:
        return spark.createDataFrame([], kind)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str, hours: Iterable[int] | None = None) -> DataFrame:
    """All rows of the table at ``path``, or those of some ``hours``, with their batch id in ``epoch``; none if there is no table yet.

    Rows from a snapshot have the id of the last batch in it.
    """
    return _read(spark, path, schema, *live_folders(spark, path, hours))


def compact(
    spark: SparkSession, path: str, schema: T.StructType | str, merge: Callable[[DataFrame], DataFrame],
    before: int, hours: Iterable[int] | None = None, least: int = MERGE_AFTER,
) -> list[int]:
    """Merge the rows of every hour with ``least`` batches or more since its last snapshot; return these hours.

    Only batches ``before`` the given id are merged: those that a stream has
    committed and will not process again. ``merge`` turns an hour's rows into fewer
    that mean the same.
    """
    snapshots, batches = live_folders(spark, path, hours)
    due = {hour: own for hour, ids in batches.items() if len(own := [i for i in ids if i < before]) >= least}
    for hour, own in due.items():
        rows = _read(spark, path, schema, {hour: snapshots[hour]} if hour in snapshots else {}, {hour: own}).drop(EPOCH)
        target = f"{path}/{SNAPSHOTS}/{hour}/{max(own):012d}-{uuid.uuid4().hex[:8]}"
        merge(rows).withColumn(EPOCH, F.lit(max(own)).cast("long")).write.parquet(target)
    return sorted(due)


def latest(rows: DataFrame) -> DataFrame:
    """The row with the largest version of every ``id``."""
    order = F.struct("version", EPOCH) if EPOCH in rows.columns else F.struct("version")
    cols = [c for c in rows.columns if c != EPOCH]
    return rows.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("_row")).select("_row.*")


def read_latest(spark: SparkSession, path: str, schema: T.StructType | str, hours: Iterable[int] | None = None) -> DataFrame:
    """The table at ``path`` with the latest version of each ``id``, without ``version``."""
    return latest(read_batches(spark, path, schema, hours)).drop("version")


def cassandra_writer(keyspace: str, options: dict[str, str] | None = None):
    """A writer that upserts each result table into a Cassandra table of the same name.

    Cassandra writes by primary key are upserts, so the stable ``id`` column
    makes a replayed batch overwrite its own rows. Needs the Spark Cassandra
    connector on the classpath; use it as ``MonitorSink(write=...)``.
    """

    def write(rows: DataFrame, path: str, batch_id: int) -> None:
        table = path.rstrip("/").rsplit("/", 1)[-1]
        (
            rows.write.format("org.apache.spark.sql.cassandra")
            .options(keyspace=keyspace, table=table, **(options or {}))
            .mode("append")
            .save()
        )

    return write
