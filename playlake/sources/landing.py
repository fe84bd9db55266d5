"""Landing zone: JSON Lines events as they arrive from game clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from playlake import schemas

# Every field is read as text first; ``ts`` is then validated and converted,
# so a bad value nulls only its own field and never fails the job.
_LINE_FIELDS = StructType(
    [StructField(f.name, StringType(), True) for f in schemas.LANDING_EVENT.fields]
)

# Accepted event times: date, 'T' or space, time, up to six fraction digits,
# then optionally Z or a +hh:mm / -hh:mm offset (no offset means UTC).
TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
# A line that is one braced text; (?s) as any character may stand between the braces.
_BRACED = r"(?s)^\s*\{.*\}\s*$"
# Only JSON proper is accepted.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_event_time(text) -> Column:
    """Convert an ISO-8601 event time string; anything invalid becomes NULL."""
    s = F.col(text) if isinstance(text, str) else text
    zoned = F.when(s.rlike(_ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(TS_PATTERN), F.try_to_timestamp(zoned))


def parse_lines(lines: DataFrame, line_col: str = "line", keep=("line_id",)) -> DataFrame:
    """Parse one JSON object per line under the landing schema.

    Empty lines give no row.  A line that is not one complete JSON object
    gives NULL in every field; missing keys, JSON nulls and invalid times give
    NULL in their own field; unknown keys are ignored.  Columns listed in
    ``keep`` are carried through unchanged.

    The JSON reader stops after the first value, so ``{...} junk`` would
    parse.  Each line is therefore read wrapped as a one-element array, where
    anything after the object is a syntax error, and must start with ``{``
    and end with ``}``.
    """
    parsed = lines.where(F.col(line_col) != "").select(*keep, one_object(line_col).alias("_e"))
    return parsed.select(*keep, *_event_fields())


def one_object(line_col: str) -> Column:
    """The event fields of a line as text; NULL if the line is not one complete JSON object."""
    line = F.col(line_col)
    wrapped = F.from_json(
        F.concat(F.lit("["), line, F.lit("]")), ArrayType(_LINE_FIELDS), _STRICT
    )
    return F.when(line.rlike(_BRACED) & (F.size(wrapped) == F.lit(1)), wrapped.getItem(0))


def _event_fields() -> list:
    texts = [F.col(f"_e.{name}").alias(name) for name in ("country", "event", "player_id", "session_id")]
    return [*texts, parse_event_time(F.col("_e.ts")).alias("ts")]


def judge_lines(lines: DataFrame) -> DataFrame:
    """``line_id, landing_file, line``, the parsed event fields, and ``reason``.

    ``reason`` is the first thing that makes a line useless for loading, and NULL for a good line:
    ``empty``, ``not_json`` (not one complete JSON object), ``no_time`` (missing or invalid),
    ``unknown_event`` (not exactly ``start`` or ``end``), ``no_session`` or ``no_player``.
    """
    columns = ["line_id", "landing_file", "line"]
    known = F.coalesce(F.col("event").isin("start", "end"), F.lit(False))
    reason = (
        F.when(F.coalesce("line", F.lit("")) == "", "empty")
        .when(F.col("_e").isNull(), "not_json")
        .when(F.col("ts").isNull(), "no_time")
        .when(~known, "unknown_event")
        .when(F.col("session_id").isNull(), "no_session")
        .when(F.col("player_id").isNull(), "no_player")
    )
    parsed = lines.select(*columns, one_object("line").alias("_e")).select("*", *_event_fields())
    return parsed.withColumn("reason", reason).drop("_e")


def read_landing_files(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Read landing files (JSON Lines, any Hadoop codec such as .bz2).

    Files are read as text and parsed with :func:`parse_lines`, so files and
    lines kept in a table follow one rule for bad input.  bzip2 input stays
    splittable, so one large file is still read by many tasks.
    """
    text = spark.read.text(path)
    if with_file:
        text = text.select("value", F.col("_metadata.file_path").alias("landing_file"))
        return parse_lines(text, "value", keep=("landing_file",))
    return parse_lines(text, "value", keep=())


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Give ``df`` exactly the columns, order and types of ``schema``.

    Present columns are converted with ``try_cast`` (a bad value becomes
    NULL), absent ones are NULL of the declared type, extra ones are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.try_cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)
