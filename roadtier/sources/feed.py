"""Landing feed: CSV text of incident records, as files or as a table of lines.

Fields bind by position to the 45 record columns (header names are ignored),
RFC 4180 quoting with doubled quotes, empty field = null, text kept as is. Every
field is first read as text and then typed by the rules below, so that batch
files, streamed files and line tables give identical records:

* integers and doubles only in plain decimal form (``2.0`` is no integer,
  ``1e3`` and ``1d`` are no doubles); ``NaN`` is NaN;
* booleans ``true``/``false`` in any letter case;
* timestamps only as ``yyyy-MM-dd HH:mm:ss`` (UTC wall clock): fractional
  seconds or a ``T`` separator do not parse.

A field that does not parse is null; the record is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from roadtier.sources.schema import FEED_HEADER, RECORD_COLUMNS, RECORD_FIELDS, RECORD_TEXT_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_OPTIONS = {"escape": '"', "quote": '"', "sep": ",", "mode": "PERMISSIVE"}
FIELD_COUNT = len(RECORD_COLUMNS)

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# What other writers of the feed deliver: ISO times, with fractions, and whole numbers as decimals.
LOOSE_TIME_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?\z"
WHOLE_DECIMAL_TEXT = r"^([+-]?[0-9]+)\.0+\z"
RECOVERABLE = ["severity", "start_time", "end_time", "weather_timestamp"]
# A field with doubled quotes is several of these in a row; possessive, as fields can be long.
QUOTED_PART = r'"[^"]*+"'


def typed_field(text: Column, dtype: T.DataType) -> Column:
    """Type one text field by the feed's rules; anything unparsable is null."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.IntegerType):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(text == "NaN", F.lit(float("nan"))).when(
            text.rlike(DECIMAL_TEXT), text.try_cast("double")
        )
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    raise TypeError(f"no feed rule for {dtype}")


def typed_record(prefix: str = "") -> list[Column]:
    """The 45 typed record columns from text columns named ``prefix + name``."""
    return [typed_field(F.col(prefix + n), t).alias(n) for n, _, t in RECORD_FIELDS]


def bad_value(prefix: str = "") -> Column:
    """True when some non-empty field fails its column's type rule."""
    cond = F.lit(False)
    for n, _, t in RECORD_FIELDS:
        if isinstance(t, T.StringType):
            continue
        raw = F.col(prefix + n)
        cond = cond | (raw.isNotNull() & typed_field(raw, t).isNull())
    return cond


def without_trailing_cr(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields not counted."""
    bare = F.regexp_replace(line, QUOTED_PART, "")
    return (F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1).cast("int")


def split_text_fields(line: Column) -> Column:
    """The line as a struct of 45 text fields (short lines padded, extras dropped)."""
    return F.from_csv(line, RECORD_TEXT_SCHEMA.simpleString(), CSV_OPTIONS)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header, one trailing CR dropped, empty lines skipped."""
    return (
        lines.where(F.col("line_no") > 1)
        .withColumn("line", without_trailing_cr(F.col("line")))
        .where(F.col("line") != "")
    )


def parse_lines(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed records from a table of landing lines (file_path, line_no, line).

    Output: file_path, line_no, then the 45 record columns in file order, then any
    ``carry`` columns of the line table (such as arrived_at).
    """
    text = data_lines(lines).select(
        "file_path", "line_no", *carry, split_text_fields(F.col("line")).alias("f")
    )
    return text.select("file_path", "line_no", *typed_record("f."), *carry)


def loosely_typed_field(text: Column, dtype: T.DataType) -> Column:
    """A time or whole number in the looser forms; digits beyond microseconds are cut off."""
    if isinstance(dtype, T.IntegerType):
        return F.when(text.rlike(WHOLE_DECIMAL_TEXT), F.regexp_extract(text, WHOLE_DECIMAL_TEXT, 1).try_cast("int"))
    day, time, fraction = (F.regexp_extract(text, LOOSE_TIME_TEXT, i) for i in (1, 2, 3))
    seconds = F.try_to_timestamp(F.concat_ws(" ", day, time), F.lit(TIMESTAMP_FORMAT))
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("bigint")
    return F.when(text.rlike(LOOSE_TIME_TEXT), F.timestamp_micros(F.unix_micros(seconds) + micros))


def recover_values(lines: DataFrame) -> DataFrame:
    """Records of ``.csv`` landing lines whose severity or times only the looser forms can read.

    Output: file_path, line_no, the 45 record columns with those values filled in, and
    ``recovered``, their names in file order. Values that the feed's own rules read never change.
    """
    text = data_lines(lines.where(F.col("file_path").endswith(".csv"))).select(
        "file_path", "line_no", split_text_fields(F.col("line")).alias("f")
    )
    types = {n: t for n, _, t in RECORD_FIELDS}
    found = {f"_{n}": loosely_typed_field(F.col(f"f.{n}"), types[n]) for n in RECOVERABLE}
    typed = text.select("file_path", "line_no", *typed_record("f."), *[c.alias(n) for n, c in found.items()])
    lost = [F.when(F.col(n).isNull() & F.col(f"_{n}").isNotNull(), F.lit(n)) for n in RECOVERABLE]
    return (
        typed.withColumn("recovered", F.array_compact(F.array(*lost)))
        .where(F.size("recovered") > 0)
        .withColumns({n: F.coalesce(n, f"_{n}") for n in RECOVERABLE})
        .drop(*found)
    )


def _without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file. A task reads its pieces of files one after the other."""
    last = None
    for batch in batches:
        files, starts = batch.column("source_file").to_pylist(), batch.column("start").to_pylist()
        pieces = list(zip(files, starts, strict=True))
        keep = [start > 0 or piece == before for piece, start, before in zip(pieces, starts, [last, *pieces[:-1]], strict=True)]
        last = pieces[-1] if pieces else last
        yield batch.select([n for n in batch.schema.names if n != "start"]).filter(pa.array(keep, pa.bool_()))


def landing_text(reader: DataFrameReader | DataStreamReader, landing_dir: str, csv_only: bool = True, read_at: bool = False) -> DataFrame:
    """Landing files as 45 text fields plus ``source_file`` (the file's URI), in batch or as a stream.

    Files are read line by line, so their records are those of a line table: the first line is the
    header, even if it is blank, and only empty lines are skipped. Spark's CSV source would take the
    first line with text for the header and skip lines of spaces. Subfolders are searched; with
    ``csv_only`` only names ending in ``.csv`` are read, so files still being written
    (``.csv.tmp``) are left for a later run. ``read_at`` adds a column of that name with the time of the
    read. It is set before the lines are parsed: as a constant that is new in each micro-batch, it would
    have Spark compile the whole parser again for each.
    """
    reader = reader.options(recursiveFileLookup=True, lineSep="\n")
    if csv_only:
        reader = reader.option("pathGlobFilter", "*.csv")
    meta = F.col("_metadata")
    kept = {"line": F.col("value"), "source_file": meta["file_path"]} | ({"read_at": F.current_timestamp()} if read_at else {})
    lines = reader.text(landing_dir).select(*[c.alias(n) for n, c in kept.items()], meta["file_block_start"].alias("start"))
    schema = "line string, source_file string" + (", read_at timestamp" if read_at else "")
    body = lines.mapInArrow(_without_first_lines, schema).withColumn("line", without_trailing_cr(F.col("line")))
    lineage = [n for n in kept if n != "line"]
    return body.where(F.col("line") != "").select(split_text_fields(F.col("line")).alias("f"), *lineage).select("f.*", *lineage)


def read_landing_records(spark: SparkSession, landing_dir: str, csv_only: bool = True) -> DataFrame:
    """Typed records of the landing CSV files (45 columns), header line skipped."""
    return landing_text(spark.read, landing_dir, csv_only).select(*typed_record())


def header_mismatches(lines: DataFrame, expected: str = FEED_HEADER) -> DataFrame:
    """Files whose first line is not the expected header (compared exactly)."""
    header = without_trailing_cr(F.col("line"))
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_path", header.alias("header"))
        .where(F.col("header") != F.lit(expected))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its defects: empty, short, long, bad value.

    Kept as rows so the offending lines can be inspected, not only counted.
    """
    body = lines.where(F.col("line_no") > 1).withColumn("line", without_trailing_cr(F.col("line")))
    n = field_count(F.col("line"))
    empty = F.col("line") == ""
    fields = split_text_fields(F.col("line"))
    return body.select(
        "file_path", "line_no", "line",
        empty.alias("is_empty"),
        (~empty & (n < FIELD_COUNT)).alias("is_short"),
        (~empty & (n > FIELD_COUNT)).alias("is_long"),
        fields.alias("f"),
    ).withColumn("is_bad", ~F.col("is_empty") & bad_value("f.")).drop("f")


def malformed_line_report(lines: DataFrame) -> DataFrame:
    flagged = malformed_lines(lines)

    def n(c: str) -> Column:
        return F.sum(F.col(c).cast("int")).cast("bigint")

    return flagged.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("data_lines"),
        n("is_empty").alias("empty_lines"),
        n("is_short").alias("short_lines"),
        n("is_long").alias("long_lines"),
        n("is_bad").alias("bad_value_lines"),
    )
