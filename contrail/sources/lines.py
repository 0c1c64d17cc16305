"""Raw on-time text lines: header and short-record rules, fields by position.

A line starting with 'YEAR' is a header (case matters). The rest are split
on every comma, trailing empty fields are removed, and a record needs at
least 24 fields. Integer fields must be strict integers, taxi-out a decimal
number, and string fields are kept exactly, with an empty field as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.parse import parse_decimal, parse_int
from contrail.schema import ON_TIME_COLUMNS, TAXI_OUT_POSITION
from contrail.session import ensure_checkpoint_dir

MIN_FIELDS = 24


def split_fields(line: Column) -> Column:
    """Fields of a line split on every comma, trailing empty fields removed."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def is_header(line: Column) -> Column:
    """A header line starts with YEAR (case matters)."""
    return line.startswith("YEAR")


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, null past the end."""
    return F.get(fields, position)


def typed_columns(fields: Column) -> list[Column]:
    """The 31 on-time columns read from fields by position."""
    cols = []
    for pos, (name, dtype) in enumerate(ON_TIME_COLUMNS):
        raw = field(fields, pos)
        if pos == TAXI_OUT_POSITION:
            value = parse_decimal(raw)
        elif isinstance(dtype, T.StringType):
            value = F.when(raw != "", raw)
        else:
            value = parse_int(raw)
        cols.append(value.alias(name))
    return cols


def kept_records(lines: DataFrame) -> DataFrame:
    """Lines that are not headers and have enough fields, with their `fields` array."""
    # Looking for the comma before the last field needed, instead of at the array's size, splits each line once and not twice.
    text = F.rtrim(F.col("line"), F.lit(","))
    enough = F.substring_index(text, ",", MIN_FIELDS - 1) != text
    return lines.where(~is_header(F.col("line")) & enough).withColumn("fields", split_fields(F.col("line")))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed flight rows from (file_name, line_number, line): one row per kept line."""
    kept = kept_records(lines)
    return kept.select("file_name", "line_number", "fields", *typed_columns(F.col("fields")))


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, block, line) from every text file below root; lines end in LF or CRLF.

    Large files are read by several tasks, one block each; block is where a
    block starts in its file. file_name is the file's path relative to root.
    """
    return named_lines(spark.read.option("recursiveFileLookup", True).text(root), root)


def named_lines(text: DataFrame, root: str) -> DataFrame:
    """(file_name, block, line) from lines that Spark reads, in a batch or a stream, from files below root."""
    folder = _strip_scheme(root).rstrip("/") + "/"
    # Spark gives the path as a URI, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    at = F.instr(path, folder)
    name = F.when(at > 0, F.substring(path, at + len(folder), F.length(path))).otherwise(path)
    return text.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_number, line) from (file_name, block, line) as read, each block in order within one partition.

    Lines are counted per block, and a block's first number follows from the counts of the
    blocks before it. These few numbers are sent to the lines, which stay where they are. The
    input is read twice and must have the same partitions both times.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_name", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1
    starts = blocks.select("file_name", "block", shift.alias("_shift"))
    return placed.join(F.broadcast(starts), ["file_name", "block"]).select("file_name", (F.col("_at") + F.col("_shift")).alias("line_number"), "line")


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, line_number, line) from every text file below root.

    The lines are stored once below the shared checkpoint folder, since Spark
    may cut the files into other blocks when it reads them again.
    """
    ensure_checkpoint_dir(spark)
    return number_lines(read_text_lines(spark, root).checkpoint())


def _strip_scheme(path: str) -> str:
    if "://" in path:
        path = path.split("://", 1)[1]
    elif path.startswith("file:"):
        path = path[5:]
    return path


def read_flight_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed flight rows from delivered on-time text files below root (file_name relative to root)."""
    return parse_flight_lines(read_text_files(spark, root))
