"""Writing tables: snapshots swapped in by a pointer, appends, upserts, outbox.

Plain Parquet has no transactions, so a table here is a folder of immutable
snapshots plus a small ``_CURRENT`` file naming the live one. A refresh writes a
new snapshot and only then moves the pointer, so a failed or stopped write
leaves the old table readable, and readers never see a half-written folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, then rename it over the old one, which stays readable until then."""
    fs, target, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(tmp, target, options)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def current_snapshot(spark: SparkSession, table: str) -> str | None:
    """Folder of the live snapshot of ``table``, or None when it has none yet."""
    name = _read_text(spark, f"{table}/{POINTER}")
    return f"{table}/{name}" if name else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    snap = current_snapshot(spark, table)
    return spark.read.parquet(snap) if snap else None


def replace_table(df: DataFrame, table: str, keep_when_empty: bool = True,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh: write a new snapshot, then point the table at it.

    With ``keep_when_empty`` an empty input keeps the old table, so a failed
    upstream fetch can not wipe it. Returns the live table.
    """
    spark = df.sparkSession
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    name = f"snapshot={stamp}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{name}")
    fresh = spark.read.schema(df.schema).parquet(f"{table}/{name}")
    old = current_snapshot(spark, table)
    if keep_when_empty and old is not None and fresh.isEmpty():
        return spark.read.parquet(old)
    _write_text(spark, f"{table}/{POINTER}", name)
    return fresh


def add_rows(df: DataFrame, table: str) -> None:
    """Add rows to the live snapshot of ``table``, or start the table with them."""
    live = current_snapshot(df.sparkSession, table)
    if live is None:
        replace_table(df, table)
    else:
        df.write.mode("append").parquet(live)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows (logs, alerts, accepted loads) to a Parquet folder."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, place, _ = _fs(spark, path)
    return fs.exists(place)


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a Parquet folder, or None before the first write."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the folder does not hold yet, so a rerun adds nothing."""
    old = read_written(df.sparkSession, path)
    if old is not None:
        old = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
        df = df.join(old, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys], "left_anti")
    append_table(df, path)


def conform_schema(df: DataFrame, like: DataFrame) -> DataFrame:
    """Add the columns of ``like`` that ``df`` lacks as typed nulls."""
    have = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields if f.name not in have]
    return df.select("*", *extra)


def dedupe_updates(updates: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One update per key: the first in ``order`` (the last to arrive wins)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return updates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert(target: DataFrame, updates: DataFrame, keys: list[str],
           order: list[Column] | None = None, source_col: str | None = None) -> DataFrame:
    """Matched keys are replaced whole by the update, other updates are added.

    Both sides are shuffled once on the key; the anti join and the union keep
    that partitioning, so a rerun with the same updates gives the same table.
    """
    if order is not None:
        updates = dedupe_updates(updates, keys, order)
    updates = updates.select(*target.columns)
    kept = target.join(updates.select(*keys), keys, "left_anti").select(*target.columns)
    if source_col:
        return (kept.withColumn(source_col, F.lit("target"))
                .unionByName(updates.withColumn(source_col, F.lit("update"))))
    return kept.unionByName(updates)


def merge_counts(target_keys: DataFrame, update_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Processed, updated, inserted and failed counts of merging updates by key."""
    u = update_keys.select(*keys).distinct()
    t = target_keys.select(*keys).distinct().withColumn("_in_target", F.lit(True))
    j = u.join(t, keys, "left")
    return j.agg(F.count(F.lit(1)).alias("processed"),
                 F.count_if(F.col("_in_target").isNotNull()).alias("updated"),
                 F.count_if(F.col("_in_target").isNull()).alias("inserted"),
                 F.lit(0).cast("bigint").alias("failed"))


def replace_children(target: DataFrame, rows: DataFrame, parents: DataFrame, parent_key: str) -> DataFrame:
    """Drop every child row of the refreshed parents, then add the new rows.

    Parents that now have no children still lose their old rows.
    """
    kept = target.join(parents.select(parent_key).distinct(), parent_key, "left_anti").select(*target.columns)
    return kept.unionByName(rows.select(*target.columns))


def replace_range(target: DataFrame, rows: DataFrame, col: str, lo, hi) -> DataFrame:
    """Delete ``lo <= col <= hi`` and insert ``rows``; an empty fetch changes nothing."""
    if rows.isEmpty():
        return target
    c = F.col(col)
    kept = target.filter(~F.coalesce((c >= F.lit(lo)) & (c <= F.lit(hi)), F.lit(False)))
    return kept.unionByName(rows.select(*target.columns))


def to_outbox(df: DataFrame, channel: str, key: Column, action: Column | str,
              payload_cols: list[str]) -> DataFrame:
    """Outbound effects as rows ``(channel, key, action, payload)``.

    A separate sender delivers them; the outbox makes every effect visible,
    replayable and idempotent by (channel, key, action).
    """
    act = F.lit(action) if isinstance(action, str) else action
    return df.select(F.lit(channel).alias("channel"), key.cast("string").alias("key"),
                     act.alias("action"), F.to_json(F.struct(*payload_cols)).alias("payload"))


def write_outbox(df: DataFrame, path: str) -> None:
    """Append outbox rows, one folder per channel."""
    df.write.mode("append").partitionBy("channel").parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """A tabular report as CSV files with a header each, written in parallel.

    Values are written exactly: Spark's CSV writer trims spaces unless told not to.
    Quotes are doubled; read values with line breaks by the options multiLine and
    escape='"'.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
