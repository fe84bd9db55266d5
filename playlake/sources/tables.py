"""Lake tables: partitioned Parquet directories with declared layouts.

Tables are plain Parquet directories partitioned by a date column.  Each has a
*layout*: its schema, its partition column and the order rows take inside a
partition.  Writers range-partition on (partition column, order columns), so
one busy date is spread over several tasks and files instead of one, and each
file is sorted for the lookups that read it.

Updates never rewrite a whole table.  :func:`publish` stages the new content
once, replaces the partitions whose old rows change with Spark's dynamic
partition overwrite, clears replaced partitions that became empty, and moves
the staged files of every other partition into the table.  Each of these steps
can be repeated, so :func:`finish_publishing` completes a publish that was
stopped; writers call it before they read the table.  This supports a single
writer per table; readers running during a publish may see a mix of old and
new partitions.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake import schemas


#: Folder name that stands for NULL in a partition column.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: In a staging folder: what is to be published, and that it has been.
PLAN_FILE, DONE_FILE = "_publish.json", "_published"
#: Ids are most of a table and look random, so only a codec with entropy coding makes them smaller.
CODEC = "zstd"


@dataclass(frozen=True)
class Layout:
    """Schema, partition column and in-partition order of a table.

    ``order`` names columns; a leading ``-`` sorts that column descending.
    """

    schema: StructType
    partition: str
    order: tuple = ()

    @property
    def columns(self) -> list:
        return schemas.names(self.schema)


RAW_LAYOUT = Layout(schemas.RAW_EVENTS, schemas.RAW_PARTITION, ("ts",))
SESSIONS_LAYOUT = Layout(schemas.SESSIONS, schemas.SESSIONS_PARTITION, ("session_id", "player_id", "end_ts"))
STARTED_LAYOUT = Layout(schemas.SERVING, schemas.SERVING_PARTITION, ("country", "ts"))
COMPLETED_LAYOUT = Layout(schemas.SERVING, schemas.SERVING_PARTITION, ("player_id", "-ts"))


def _sort_col(name: str) -> Column:
    if name.startswith("-"):
        return F.col(name[1:]).desc_nulls_last()
    return F.col(name).asc_nulls_first()


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table (a partitioned directory or a single file) by location.

    The declared schema is always passed, so empty tables read fine, and the
    declared column order is restored (a partitioned read puts the partition
    column last).
    """
    return spark.read.schema(schema).parquet(path).select(*schemas.names(schema))


def laid_out(df: DataFrame, layout: Layout, spread: bool = True) -> DataFrame:
    """Partition and sort ``df`` by the layout's partition and order.

    With ``spread`` rows are range-partitioned on (partition, order), which
    splits a busy date over several tasks at the price of a sampling pass.
    Without it (small writes such as one landing file) rows keep their
    partitioning and are only sorted, which saves a shuffle; each task then
    writes one file per date it holds.
    """
    keys = [F.col(layout.partition).asc_nulls_first()] + [_sort_col(c) for c in layout.order]
    rows = df.select(*layout.columns)
    if spread:
        rows = rows.repartitionByRange(*keys)
    return rows.sortWithinPartitions(*keys)


def write_table(
    df: DataFrame, path: str, layout: Layout, mode: str = "errorifexists", spread: bool = True
) -> None:
    """Write ``df`` as a table partitioned by the layout's partition column.

    The default mode refuses to write where a table already exists.
    """
    rows = laid_out(df, layout, spread)
    rows.write.mode(mode).partitionBy(layout.partition).parquet(path, compression=CODEC)


def append_table(df: DataFrame, path: str, layout: Layout, spread: bool = True) -> None:
    """Append rows as new files; existing files are never rewritten.

    Append-only tables can be read as streams: new files are new rows.  A stop can leave a part of
    the rows in the table; jobs that must be repeatable use :func:`add_rows`.
    """
    write_table(df, path, layout, mode="append", spread=spread)


def reset_table(spark: SparkSession, path: str, layout: Layout) -> None:
    """Replace a table with an empty one of the declared schema.

    Streams can then attach to the location before any data arrives.
    """
    empty = spark.createDataFrame([], layout.schema)
    empty.write.mode("overwrite").partitionBy(layout.partition).parquet(path)


def new_scratch(table_path: str, label: str = "staging") -> str:
    """A fresh, hidden staging folder under a table (ignored by its readers)."""
    return f"{table_path.rstrip('/')}/_{label}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def _sql_text(value: str) -> str:
    """A SQL string literal body with quotes and backslashes escaped."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """The path's file system and the path, for any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _partition_folder(layout: Layout, value) -> str:
    return f"{layout.partition}={value.isoformat() if value else NULL_PARTITION}"


def _partition_exists(spark: SparkSession, path: str, layout: Layout, value) -> bool:
    files, folder = _hadoop(spark, f"{path.rstrip('/')}/{_partition_folder(layout, value)}")
    return files.exists(folder)


def _clear_partition(spark: SparkSession, path: str, layout: Layout, value) -> None:
    """Empty one partition with a static-partition overwrite of no rows.

    A partition with no folder holds nothing and is left alone (the table
    may then have no partition at all, which the overwrite could not name).
    """
    if not _partition_exists(spark, path, layout, value):
        return
    view = f"_playlake_target_{uuid.uuid4().hex[:12]}"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout.schema.fields)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} ({ddl}) USING parquet OPTIONS (path '{_sql_text(path)}')")
    try:
        data_cols = [f for f in layout.schema.fields if f.name != layout.partition]
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        literal = f"'{value.isoformat()}'" if value else "NULL"
        spark.sql(
            f"INSERT OVERWRITE TABLE {view} PARTITION (`{layout.partition}` = {literal}) "
            f"SELECT {nulls} WHERE false"
        )
    finally:
        spark.catalog.dropTempView(view)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system is a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def _partition_values(table: DataFrame, partition: str) -> set:
    """Date partition values present in a table, read from its file listing."""
    values = set()
    for name in table.inputFiles():
        for part in name.split("/"):
            if part.startswith(f"{partition}="):
                text = unquote(part.split("=", 1)[1])
                values.add(None if text == NULL_PARTITION else dt.date.fromisoformat(text))
    return values


def publish(spark: SparkSession, path: str, new_rows: DataFrame, layout: Layout, replace) -> list:
    """Write ``new_rows`` into the table at ``path``, replacing partitions ``replace``.

    ``new_rows`` is the complete new content of the partitions in
    ``replace`` and may read the table itself.  Rows for other partitions
    are added as new files, leaving the files already there untouched.
    Partitions in ``replace`` that receive no rows are cleared.  Returns the
    dates that were cleared.

    The rows are first written to a staging folder, together with the list of
    partitions to replace.  A stop before that list is written changes nothing;
    after a later one, :func:`finish_publishing` does the rest.
    """
    staging = _stage(spark, path, new_rows, layout, set(replace))
    emptied = _apply_staged(spark, path, staging, layout, set(replace))
    remove_own_folder(spark, staging)
    return emptied


def add_rows(spark: SparkSession, path: str, rows: DataFrame, layout: Layout) -> int:
    """Add ``rows`` to the table as new files and return their number.

    Unlike a plain append, a stop never leaves a part of the rows for good: they are either not
    in the table, or :func:`finish_publishing` adds the rest.  The rows are counted from the
    staged files, so neither they nor the table are read again.
    """
    staging = _stage(spark, path, rows, layout, set())
    number = read_table(spark, staging, layout.schema).count()
    _apply_staged(spark, path, staging, layout, set())
    remove_own_folder(spark, staging)
    return number


def _stage(spark: SparkSession, path: str, rows: DataFrame, layout: Layout, replace: set) -> str:
    """Write rows and the partitions they replace to a staging folder of the table."""
    staging = new_scratch(path)
    write_table(rows, staging, layout, mode="overwrite")
    values = [value and value.isoformat() for value in replace]
    _write_text(spark, f"{staging}/{PLAN_FILE}", json.dumps(values))
    return staging


def finish_publishing(spark: SparkSession, path: str, layout: Layout) -> int:
    """Complete publishes into the table that were stopped; returns how many there were.

    Their staging folders stay, marked as published: they belong to an earlier run.
    """
    files, pattern = _hadoop(spark, f"{path.rstrip('/')}/_staging/*/{PLAN_FILE}")
    stopped = 0
    for found in files.globStatus(pattern) or []:
        staging = found.getPath().getParent().toString()
        done = f"{staging}/{DONE_FILE}"
        if files.exists(_hadoop(spark, done)[1]):
            continue
        values = json.loads(_read_text(spark, f"{staging}/{PLAN_FILE}"))
        replace = {value and dt.date.fromisoformat(value) for value in values}
        _apply_staged(spark, path, staging, layout, replace)
        _write_text(spark, done, "")
        stopped += 1
    return stopped


def _apply_staged(spark: SparkSession, path: str, staging: str, layout: Layout, replace: set) -> list:
    """Bring staged rows into the table, in steps that give the same table when repeated."""
    staged = read_table(spark, staging, layout.schema)
    present = _partition_values(staged, layout.partition)
    if present & replace:
        col = F.col(layout.partition)
        in_replace = col.isin([v for v in replace if v is not None])
        if None in replace:
            in_replace = in_replace | col.isNull()
        _replace_partitions(staged.where(in_replace), path, layout)
    emptied = replace - present
    for value in emptied:
        _clear_partition(spark, path, layout, value)
    # Moved files leave the staging folder, so none is added twice.
    for value in present - replace:
        _move_files(spark, staging, path, _partition_folder(layout, value))
    spark.catalog.refreshByPath(path)
    return sorted(value for value in emptied if value is not None)


def _replace_partitions(rows: DataFrame, path: str, layout: Layout) -> None:
    """Overwrite the partitions that ``rows`` has, each file in the layout's order."""
    (
        laid_out(rows, layout, spread=False)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(layout.partition)
        .parquet(path, compression=CODEC)
    )


def _move_files(spark: SparkSession, source: str, target: str, folder: str) -> None:
    """Move the files of one partition folder; Spark gives every file a name of its own."""
    files, old = _hadoop(spark, f"{source}/{folder}")
    new = _hadoop(spark, f"{target.rstrip('/')}/{folder}")[1]
    files.mkdirs(new)
    for found in files.listStatus(old):
        name = found.getPath().getName()
        if name.startswith("part-") and not files.rename(found.getPath(), _hadoop(spark, f"{new}/{name}")[1]):
            raise OSError(f"could not move {found.getPath()} to {new}")


def set_mark(spark: SparkSession, folder: str, mark: str) -> None:
    """Leave a mark on a folder that later runs can look for."""
    _write_text(spark, f"{folder}/{mark}", "")


def marked_folders(spark: SparkSession, path: str, label: str, mark: str, without: str) -> list:
    """Scratch folders of a table that have one mark and not the other."""
    files, pattern = _hadoop(spark, f"{path.rstrip('/')}/_{label}/*/{mark}")
    found = [status.getPath().getParent().toString() for status in files.globStatus(pattern) or []]
    return [folder for folder in found if not files.exists(_hadoop(spark, f"{folder}/{without}")[1])]


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is either absent or whole."""
    files, place = _hadoop(spark, path)
    partial = _hadoop(spark, f"{path}.partial")[1]
    out = files.create(partial, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(partial, place):
        raise OSError(f"could not write {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    files, place = _hadoop(spark, path)
    stream = files.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, layout: Layout) -> None:
    """Replace a table's data and schema with ``df``, even if ``df`` reads it.

    The frame is first written to a staging folder beside the table, so the
    old files are deleted only once the new content is safely stored.
    """
    staging = f"{path.rstrip('/')}.replacement-{uuid.uuid4().hex}"
    write_table(df, staging, layout)
    staged = read_table(spark, staging, layout.schema)
    write_table(staged, path, layout, mode="overwrite", spread=False)
    remove_own_folder(spark, staging)


def register_table(spark: SparkSession, name: str, path: str, layout: Layout) -> None:
    """Make a table location queryable in SQL as ``schema.table``.

    Creates the schema and the external table when missing, points an existing
    registration at ``path`` if it named another location, and discovers every
    partition on disk.  Registering again changes nothing.
    """
    database = name.split(".")[0]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(name):
        info = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        location = info[0]["data_type"] if info else ""
        if _plain(location) != _plain(path):
            spark.sql(f"DROP TABLE {name}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
        f"PARTITIONED BY (`{layout.partition}`) LOCATION '{_sql_text(path)}'"
    )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _plain(location: str) -> str:
    loc = location or ""
    for prefix in ("file://", "file:"):
        if loc.startswith(prefix):
            loc = loc[len(prefix):]
    return loc.rstrip("/")
