"""Trip export CSV files: reading with the fixed schema, header checks, writing.

Fields bind by position to the 13 trip columns and are never type-inferred. Spark's
permissive CSV mode gives the behaviour exports need: a field that does not parse becomes
NULL while the row is kept, a short row is padded with NULL, extra fields are dropped and
empty lines are skipped. Quotes follow RFC 4180 (a quote inside a field is doubled).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from cyclestats.config import NEW_YORK
from cyclestats.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from cyclestats.sources.files import list_files, qualified

# Wall-clock times as exports write them; the fraction is optional and may have 1-6 digits.
READ_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Times are written with all six fractional digits so that a CSV round trip is exact.
WRITE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": READ_TIME_FORMAT,
    "enforceSchema": "true",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": WRITE_TIME_FORMAT,
    # Spark trims leading and trailing spaces on write unless told not to.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TIME_COLUMNS = ("started_at", "ended_at")


def _reader(spark: SparkSession, schema: StructType, recursive: bool):
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    return reader


def read_trip_csv(spark: SparkSession, paths, recursive: bool = False) -> DataFrame:
    """Read headered trip CSV files with the fixed schema.

    ``paths`` is a path, a glob or a list of them. With ``recursive`` every ``*.csv`` file
    (case-sensitive) below the given folders is read. The header line of each file is
    skipped without being checked; see :func:`check_trip_csv_headers`.
    """
    return _reader(spark, TRIP_SCHEMA, recursive).csv(paths)


def read_trip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.csv`` files directly in ``folder`` (not sub-folders, not ``.CSV``)."""
    return read_trip_csv(spark, f"{folder.rstrip('/')}/*.csv")


# A time field: date, 'T' or space, time with optional fraction, optional 'Z' or offset of up
# to 18 hours. Seconds stop at 59, as a 60th would run into the next minute.
_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00))?$"
)


def parse_export_time(text: Column, zone: str = NEW_YORK) -> Column:
    """Parse an export time to a ``zone`` wall-clock ``timestamp_ntz``.

    ``yyyy-MM-dd HH:mm:ss[.fraction]`` is already wall-clock time and is kept as written.
    ``yyyy-MM-ddTHH:mm:ss[.fraction]`` followed by ``Z`` or an offset such as ``+02:00`` is
    an instant and becomes its wall-clock time in ``zone``. Anything else, including
    impossible dates, is NULL.

    One regular expression validates the shape and captures the zone suffix; the date and
    time fields sit at fixed positions and are cut out with ``substring``.
    """
    offset = F.regexp_extract(text, _TIME_PATTERN, 2)
    matched = text.rlike(_TIME_PATTERN)
    seconds_len = F.length(text) - F.length(offset) - F.lit(17)
    local = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"), F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.substring(text, F.lit(18), seconds_len).cast("decimal(16,6)"),
    )
    sep = F.substring(text, 11, 1)
    offset_zone = F.when(offset == "Z", F.lit("UTC")).otherwise(
        F.regexp_replace(offset, r"^([+-]\d{2})(\d{2})$", "$1:$2")
    )
    plain = matched & (sep == " ") & (offset == "")
    instant = matched & (sep == "T") & (offset != "")
    return (
        F.when(plain, local)
        .when(instant, F.convert_timezone(offset_zone, F.lit(zone), local))
    )


def read_trip_csv_zoned(spark: SparkSession, paths, zone: str = NEW_YORK,
                        recursive: bool = False) -> DataFrame:
    """Like :func:`read_trip_csv`, but times marked as UTC instants (``...Z``) or with an
    offset are converted to ``zone`` wall-clock time instead of becoming NULL."""
    text_schema = StructType(
        [StructField(f.name, StringType() if f.name in _TIME_COLUMNS else f.dataType, True)
         for f in TRIP_SCHEMA]
    )
    raw = _reader(spark, text_schema, recursive).csv(paths)
    return raw.withColumns(
        {c: parse_export_time(F.col(c), zone).cast(TimestampNTZType()) for c in _TIME_COLUMNS}
    ).select(*TRIP_COLUMNS)


def check_trip_csv_headers(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``*.csv`` file below ``root``: its path relative to ``root``, whether
    its first line names the 13 trip columns in order (case-insensitive, spaces trimmed),
    and how many non-empty lines follow it.

    The files are read as text in parallel; a file's first line is the earliest line of
    the split that starts at byte 0. Files are listed through the file system so that
    empty files appear too.
    """
    root_uri = qualified(spark, root)
    files = list_files(spark, root, ".csv", recursive=True)
    listed = spark.createDataFrame(files, "uri string, path string")
    expected = ",".join(TRIP_COLUMNS)
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
        .text(root)
        .select(
            "value",
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        )
    )
    per_file = lines.groupBy("uri").agg(
        F.min_by("value", F.when(F.col("block") == 0, F.col("pos"))).alias("first_line"),
        F.count_if(F.length("value") > 0).alias("non_empty"),
    )
    normalized = F.array_join(
        F.transform(F.split(F.col("first_line"), ",", -1), lambda x: F.lower(F.trim(x))), ","
    )
    # Java regex literal quoting, so the folder name is matched as plain text.
    prefix = "^\\Q" + root_uri + "/\\E"
    return listed.join(per_file, "uri", "left").select(
        F.regexp_replace("path", prefix, "").alias("file_name"),
        F.coalesce(normalized == F.lit(expected), F.lit(False)).alias("header_ok"),
        (
            F.coalesce(F.col("non_empty"), F.lit(0))
            - F.when(F.length(F.col("first_line")) > 0, 1).otherwise(0)
        ).cast("long").alias("data_rows"),
    )


def read_checked_trip_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read only the trip CSV files below ``root`` whose header is valid."""
    checks = check_trip_csv_headers(spark, root).filter("header_ok")
    good = [f"{root.rstrip('/')}/{r.file_name}" for r in checks.select("file_name").collect()]
    if not good:
        return spark.createDataFrame([], TRIP_SCHEMA)
    return read_trip_csv(spark, good)


def write_trip_csv(df: DataFrame, path: str) -> None:
    """Write trips as headered CSV that reads back exactly (times to the microsecond,
    spaces and quotes kept), replacing the dataset at ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
