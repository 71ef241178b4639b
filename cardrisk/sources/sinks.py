"""Table sinks: append to an existing table by column name, and replace rows by key.

Sinks never create their target: a missing table fails the job, so a typo cannot
silently start a new table. Rows are conformed to the target's columns by name
(cast to its types, extra columns dropped) before a positional ``insertInto``.

Replacing rows by key (``upsert_by_key``) depends on the table's layout:

* a table created with key buckets (``create_table(..., bucket_keys=..., buckets=n)``)
  is partitioned by ``key_bucket``, a hash of the key. An upsert rewrites only the
  buckets its rows touch: their current rows minus the replaced keys, plus the new
  rows, staged below the shared folder and then swapped in by dynamic partition
  overwrite. A micro-batch of a few hundred keys rewrites at most that many buckets,
  not the table;
* any other table gets a new version written beside the old one, and the catalog is
  then pointed at it, so readers see either the old or the new rows.

Both are idempotent: a rerun with the same input leaves the same rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingTableError(RuntimeError):
    pass


def require_table(spark: SparkSession, table: str) -> T.StructType:
    """The schema of ``table``; fails when it does not exist."""
    if not spark.catalog.tableExists(table):
        raise MissingTableError(f"table {table} does not exist; it is never created by a job")
    return spark.table(table).schema


def conform(df: DataFrame, schema: T.StructType, required_not_null: tuple[str, ...] = ()) -> DataFrame:
    """Select the target's columns by name, cast to its types; fail on a missing column.

    Columns named in ``required_not_null`` fail the job at run time when null.
    """
    present = {f.lower() for f in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"rows lack required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in required_not_null:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null {f.name}")).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


KEY_BUCKET = "key_bucket"
_BUCKET_KEYS_PROP = "cardrisk.bucket_keys"
_BUCKETS_PROP = "cardrisk.buckets"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a row's key: a 64-bit hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(int(buckets))).cast("int")


def bucket_spec(spark: SparkSession, table: str) -> tuple[list[str], int] | None:
    """The key columns and bucket count of a table created with key buckets, else None."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    keys, n = props.get(_BUCKET_KEYS_PROP), props.get(_BUCKETS_PROP)
    return (keys.split(","), int(n)) if keys and n else None


def conform_to_table(df: DataFrame, table: str, required_not_null: tuple[str, ...] = ()) -> DataFrame:
    """:func:`conform` to the existing ``table``, adding its ``key_bucket`` when it has one."""
    spark = df.sparkSession
    schema = require_table(spark, table)
    spec = bucket_spec(spark, table)
    if spec is None:
        return conform(df, schema, required_not_null)
    data = T.StructType([f for f in schema.fields if f.name != KEY_BUCKET])
    return conform(df, data, required_not_null).withColumn(KEY_BUCKET, key_bucket(*spec)).select(
        *schema.fieldNames())


def append_to_table(df: DataFrame, table: str, required_not_null: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the existing ``table``, matching columns by name."""
    conform_to_table(df, table, required_not_null).write.insertInto(table)


def append_batch(df: DataFrame, table: str, batch: str) -> None:
    """Append ``df`` to an unpartitioned ``table`` once, however often the named ``batch`` is tried.

    The rows need no key. They are written to a folder of the attempt, which then takes the
    batch's name in one rename, so an interrupted write is never seen. Its files then move
    into the table one by one. A repeated batch finds its folder: it writes nothing and moves
    only the files still there. Readers skip these folders, whose names begin with ``_``.
    """
    spark = df.sparkSession
    rows = conform_to_table(df, table)
    location = table_location(spark, table).rstrip("/")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    named = hadoop_path(f"{location}/_batches/{batch}")
    files = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(named):
        attempt = f"{location}/_attempts/{uuid.uuid4().hex}"
        rows.write.parquet(attempt)
        files.mkdirs(named.getParent())
        _rename(files, hadoop_path(attempt), named)
    for status in files.listStatus(named):
        if not status.getPath().getName().startswith("_"):
            _rename(files, status.getPath(), hadoop_path(location, status.getPath().getName()))
    spark.catalog.refreshTable(table)


def _rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"can't move {source} to {target}")


def create_table(spark: SparkSession, table: str, schema: T.StructType, location: str,
                 partition_by: tuple[str, ...] = (), bucket_keys: Sequence[str] = (), buckets: int = 0) -> None:
    """Create an external Parquet table at ``location`` (the first version folder).

    With ``bucket_keys`` and ``buckets``, the table gets a ``key_bucket`` partition
    column (filled by the sinks), so upserts by that key rewrite only touched buckets.
    """
    fields = list(schema.fields)
    props = ""
    if bucket_keys:
        if buckets <= 0 or partition_by:
            raise ValueError("key buckets need a positive bucket count and no other partitioning")
        fields.append(T.StructField(KEY_BUCKET, T.IntegerType()))
        partition_by = (KEY_BUCKET,)
        props = (f" TBLPROPERTIES ('{_BUCKET_KEYS_PROP}' = '{','.join(bucket_keys)}', "
                 f"'{_BUCKETS_PROP}' = '{int(buckets)}')")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{parts} LOCATION '{location.rstrip('/')}/v0'{props}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {table} has no location")
    return rows[0].data_type


def _next_version(location: str, tag: str | None) -> str:
    m = re.match(r"^(.*)/v(\d+)(?:-[^/]*)?$", location.rstrip("/"))
    base, n = (m.group(1), int(m.group(2))) if m else (location.rstrip("/"), 0)
    return f"{base}/v{n + 1}" + (f"-{tag}" if tag else "")


def upsert_by_key(df: DataFrame, table: str, keys: list[str], tag: str | None = None) -> str:
    """Replace the rows of ``table`` whose keys appear in ``df`` and add the new keys.

    Keys compare null-safely. The new version is written beside the current one;
    the catalog then points at it. Returns the new location.
    """
    spark = df.sparkSession
    spark.catalog.refreshTable(table)  # another session, such as a stream's, may have written to it
    new_rows = conform_to_table(df, table)
    new_keys = new_rows.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_key_{i}"))
        cond = c if cond is None else cond & c
    spec = bucket_spec(spark, table)
    if spec is not None and list(spec[0]) == list(keys):
        return _upsert_buckets(spark, table, new_rows, new_keys, cond)
    current = spark.table(table)
    if current.isEmpty():
        # A first load: nothing to replace, so a plain append is the whole upsert.
        new_rows.write.insertInto(table)
        spark.catalog.refreshTable(table)
        return table_location(spark, table)
    kept = current.join(new_keys, cond, "left_anti")
    location = table_location(spark, table)
    target = _next_version(location, tag)
    kept.unionByName(new_rows).write.mode("overwrite").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return target


def _upsert_buckets(spark: SparkSession, table: str, new_rows: DataFrame, new_keys: DataFrame,
                    cond: Column) -> str:
    """Rewrite only the key buckets that ``new_rows`` touch (at most the bucket count).

    The new rows are persisted for the call: listing the touched buckets and writing
    must not compute them twice (in ``foreachBatch`` that would rerun the batch).
    """
    from cardrisk.session import fresh_path

    new_rows = new_rows.persist()
    try:
        touched = [r[0] for r in new_rows.select(KEY_BUCKET).distinct().collect()]
        if not touched:
            return table_location(spark, table)
        current = spark.table(table).filter(F.col(KEY_BUCKET).isin(touched))
        if current.isEmpty():
            # Nothing to replace in these buckets (a first load): a plain append, one write.
            new_rows.write.insertInto(table)
            spark.catalog.refreshTable(table)
            return table_location(spark, table)
        staging = fresh_path(spark, "upsert-staging")
        current.join(new_keys, cond, "left_anti").unionByName(new_rows).write.parquet(staging)
    finally:
        new_rows.unpersist()
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        names = spark.table(table).columns
        spark.read.parquet(staging).select(*names).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    _remove_own_folder(spark, staging)
    spark.catalog.refreshTable(table)
    return table_location(spark, table)


def append_messages(encoded: DataFrame, log_path: str) -> None:
    """Append rows with a ``payload`` to the message log at ``log_path``, with new ids and the current time."""
    encoded.select(F.expr("uuid()").alias("message_id"), F.current_timestamp().alias("publish_time"),
                   "payload").write.mode("append").parquet(log_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def begun_before(spark: SparkSession, marker: str) -> bool:
    """Whether ``marker`` exists on shared storage; creates it if not."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(marker)
    return not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(path)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process wrote in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
