"""Streaming jobs over landing folders, each resumable from its checkpoint.

Every job takes a source folder that files arrive in and a state root (a
folder below the shared checkpoint folder in a cluster). `run_*` processes
all files available now and returns when done, so it can be scheduled
repeatedly; with processing_time (for example "1 minute") it instead starts
a continuous query and returns its handle. A stop or crash at any point is
recovered from the checkpoint on the next start, and files that arrived in
between are picked up. `read_*` returns the current result.

Exactly-once: the deduplicated feed goes through Spark's file sink, whose commit log
drops partial batches; everything else goes through foreachBatch into a KeyedTable,
which takes each batch id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.raw_lines import count_checks, with_zero_totals
from contrail.plans.revisions import apply_revisions, last_revisions
from contrail.plans.routes import SCORECARD_KEYS, scorecard_aggregates, scorecard_counts
from contrail.schema import FLIGHT_REVISIONS, FLIGHTS, ON_TIME_NAMES
from contrail.session import join_path
from contrail.sources.lines import named_lines, number_lines, parse_flight_lines
from contrail.sources.tables import current_version, read_versioned, write_versioned
from contrail.streaming.keyed_table import KeyedTable, add_by_key, replace_by_key


# Files taken into one micro-batch at most; a restart resumes with the next unprocessed file.
FILES_PER_BATCH = 100


def _run(writer, checkpoint: str, processing_time: str | None = None):
    """Run until the available input is processed, or, with processing_time, start and return the query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def _parquet_stream(spark: SparkSession, source: str, schema, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


# Route scorecard


def run_route_scorecard(
    spark: SparkSession,
    source: str,
    state_root: str,
    files_per_batch: int = FILES_PER_BATCH,
    processing_time: str | None = None,
):
    """Keep the seven dashboard counts per route, day and carrier up to date as flight files arrive.

    The counts live in Spark's state store; each micro-batch emits the groups
    it changed with their full counts, which replace those rows of the result
    table (partitioned by month).
    """
    table = KeyedTable(spark, join_path(state_root, "scorecard"), "month")
    combine = replace_by_key(SCORECARD_KEYS)
    counts = _parquet_stream(spark, source, FLIGHTS, files_per_batch).groupBy(*SCORECARD_KEYS).agg(*scorecard_aggregates())
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.merge(df, bid, combine))
    return _run(writer, join_path(state_root, "_checkpoint"), processing_time)


def read_route_scorecard(spark: SparkSession, state_root: str) -> DataFrame:
    """The current scorecard: one row per route, month, day and carrier seen so far."""
    df = KeyedTable(spark, join_path(state_root, "scorecard"), "month").read()
    if df is None:
        return spark.createDataFrame([], FLIGHTS).groupBy(*SCORECARD_KEYS).agg(*scorecard_aggregates())
    return df.select(*SCORECARD_KEYS, *[name for name, _ in scorecard_counts()])


# Revision feed: dedup


def run_revision_dedup(
    spark: SparkSession,
    source: str,
    state_root: str,
    files_per_batch: int = FILES_PER_BATCH,
    processing_time: str | None = None,
):
    """Land the correction feed with rows delivered twice dropped, exactly once.

    A copy may arrive at any distance from the first delivery, so the state
    store keeps every revision_id seen (keep it on disk: see session.scale_settings)
    and no revision is ever late. Output is appended through the file sink.
    """
    feed = _parquet_stream(spark, source, FLIGHT_REVISIONS, files_per_batch)
    writer = feed.dropDuplicates(["revision_id"]).writeStream.format("parquet").option("path", join_path(state_root, "revisions"))
    return _run(writer, join_path(state_root, "_checkpoint"), processing_time)


def read_revision_dedup(spark: SparkSession, state_root: str) -> DataFrame:
    """Every revision landed so far, once per revision_id."""
    return spark.read.schema(FLIGHT_REVISIONS).parquet(join_path(state_root, "revisions"))


# Revision feed: daily counts


def run_daily_revision_counts(
    spark: SparkSession,
    source: str,
    state_root: str,
    files_per_batch: int = FILES_PER_BATCH,
    processing_time: str | None = None,
):
    """Count distinct revisions per UTC load day and operation as the feed arrives.

    Rows may arrive in any order and however late: counts have no watermark, so
    none is dropped. Changed counts replace their rows in the result table, which is
    always current. Once a newer day has been seen, a day's counts are also
    appended to the list of closed days, and again whenever a late revision changes them.
    """
    feed = _parquet_stream(spark, source, FLIGHT_REVISIONS, files_per_batch).dropDuplicates(["revision_id"])
    counts = feed.groupBy(F.window("loaded_at", "1 day").alias("w"), "op").agg(F.count(F.lit(1)).alias("revisions"))
    table = KeyedTable(spark, join_path(state_root, "daily"), "op")
    combine = replace_by_key(["window_start", "op"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, combine)
        _append_closed_days(spark, state_root, batch_id)

    per_day = counts.select(F.col("w.start").alias("window_start"), "op", "revisions")
    return _run(per_day.writeStream.outputMode("update").foreachBatch(apply), join_path(state_root, "_checkpoint"), processing_time)


CLOSED_DAYS = "window_start timestamp, op string, revisions bigint, batch bigint"


def _append_closed_days(spark: SparkSession, state_root: str, batch_id: int) -> None:
    """Append the counts of days before the newest one that aren't in the list as they stand now."""
    current = read_daily_revision_counts(spark, state_root)
    closed = current.where(F.col("window_start") < current.agg(F.max("window_start")).scalar())
    if batch_id:
        listed = read_closed_daily_revision_counts(spark, state_root).where(F.col("batch") < batch_id)
        last = listed.groupBy("window_start", "op").agg(F.max_by("revisions", "batch").alias("revisions"))
        closed = closed.join(last, ["window_start", "op", "revisions"], "left_anti")
    closed.write.mode("overwrite").parquet(join_path(state_root, f"closed/batch={batch_id}"))


def read_closed_daily_revision_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Counts of closed days in the order of `batch`; the last row of a day and operation holds."""
    return spark.read.schema(CLOSED_DAYS).parquet(join_path(state_root, "closed"))


def read_daily_revision_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current counts per UTC load day and operation."""
    df = KeyedTable(spark, join_path(state_root, "daily"), "op").read()
    if df is None:
        return spark.createDataFrame([], "window_start timestamp, op string, revisions bigint")
    return df.select("window_start", "op", "revisions")


# Revision feed: upsert into the stored flights table


def init_flights_table(spark: SparkSession, flights: DataFrame, state_root: str) -> None:
    """Store the starting flights table as the upsert target."""
    _store_flights(spark, state_root, flights.select("id", *ON_TIME_NAMES), spark.createDataFrame([], FLIGHT_REVISIONS), -1)


def _store_flights(spark: SparkSession, state_root: str, flights: DataFrame, applied: DataFrame, batch: int) -> None:
    """Commit flights with the revisions that are in them, up to and with this batch."""
    parts = {"flights": flights, "applied": applied, "batch": spark.createDataFrame([(batch,)], "batch long")}
    write_versioned(spark, join_path(state_root, "flights"), parts)


def run_revision_upsert(
    spark: SparkSession,
    source: str,
    state_root: str,
    files_per_batch: int = FILES_PER_BATCH,
    processing_time: str | None = None,
):
    """Apply the correction feed to the stored flights table, micro-batch by micro-batch.

    Each batch adds the last revision of each id it holds beside the starting
    table, which is never rewritten; readers put the two together. Every
    revision keeps its load time and deletes stay, so one that arrives after a newer
    one for the same id cannot override it.
    """
    table = KeyedTable(spark, join_path(state_root, "revisions"), "batch")
    feed = _parquet_stream(spark, source, FLIGHT_REVISIONS, files_per_batch)
    writer = feed.writeStream.foreachBatch(lambda batch, batch_id: table.append(last_revisions(batch), batch_id))
    return _run(writer, join_path(state_root, "_checkpoint"), processing_time)


def _flights_and_revisions(spark: SparkSession, state_root: str) -> tuple[DataFrame, DataFrame, int]:
    """The stored flights, the revisions that came after them, and the last batch of these.

    A flight's revision that is already in the table comes with them, so that an older one that arrives late can't override it.
    """
    root = join_path(state_root, "flights")
    version = current_version(spark, root)
    flights, applied, batch = (read_versioned(spark, root, part, version) for part in ("flights", "applied", "batch"))
    folded = batch.first()[0]
    table = KeyedTable(spark, join_path(state_root, "revisions"), "batch")
    batches = table.batches(after=folded)
    if not batches:
        return flights, applied.limit(0), folded
    news = table.read([str(b) for b in batches]).select(*applied.columns)
    return flights, news.unionByName(applied.join(news.select("id").distinct(), "id", "left_semi")), batches[-1]


def read_revision_upsert(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored flights table with every applied revision: one row per surviving id."""
    flights, revisions, _ = _flights_and_revisions(spark, state_root)
    return apply_revisions(flights, revisions)


def fold_revision_upsert(spark: SparkSession, state_root: str) -> None:
    """Write the table with its revisions as the new stored table, so that later reads skip the batches behind it.

    Run it now and then, such as once a day; the stream may go on meanwhile.
    """
    flights, revisions, batch = _flights_and_revisions(spark, state_root)
    older = read_versioned(spark, join_path(state_root, "flights"), "applied")
    applied = last_revisions(older.unionByName(revisions)).select(*older.columns)
    _store_flights(spark, state_root, apply_revisions(flights, revisions), applied, batch)


# Raw on-time files


def _line_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    reader = spark.readStream.option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch)
    return named_lines(reader.text(source), source)


def run_line_ingest(
    spark: SparkSession,
    source: str,
    state_root: str,
    files_per_batch: int = FILES_PER_BATCH,
    processing_time: str | None = None,
):
    """Parse raw on-time files as they arrive and append the typed rows, exactly once.

    A file belongs to one micro-batch, which numbers its lines however many
    tasks read it. A committed batch is never written again, so every (file_name,
    line_number) lands once however often the job is stopped and restarted.
    """
    table = KeyedTable(spark, join_path(state_root, "lines"), "batch")
    lines = _line_stream(spark, source, files_per_batch)
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: table.append_in_place(parse_flight_lines(number_lines(batch)), batch_id))
    return _run(writer, join_path(state_root, "_checkpoint"), processing_time)


def read_line_ingest(spark: SparkSession, state_root: str) -> DataFrame:
    """Typed rows of every raw line ingested so far."""
    rows = KeyedTable(spark, join_path(state_root, "lines"), "batch").read()
    if rows is None:
        return parse_flight_lines(spark.createDataFrame([], "file_name string, line_number bigint, line string"))
    return rows.drop("batch")


def run_parse_errors(
    spark: SparkSession,
    source: str,
    state_root: str,
    files_per_batch: int = FILES_PER_BATCH,
    processing_time: str | None = None,
):
    """Maintain the raw-line parse error counts while files arrive.

    The result table holds the running counts. Each micro-batch is counted by itself and added
    to them once, so a restart has no other state to load.
    """
    table = KeyedTable(spark, join_path(state_root, "errors"), "check_name")
    combine = add_by_key(["check_name", "airline", "raw_value"], "records")
    lines = _line_stream(spark, source, files_per_batch)
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: table.merge(count_checks(batch), batch_id, combine))
    return _run(writer, join_path(state_root, "_checkpoint"), processing_time)


def read_parse_errors(spark: SparkSession, state_root: str) -> DataFrame:
    """Current parse-error counts, with the two totals always present."""
    df = KeyedTable(spark, join_path(state_root, "errors"), "check_name").read()
    if df is None:
        df = spark.createDataFrame([], "check_name string, airline string, raw_value string, records bigint")
    return with_zero_totals(df.select("check_name", "airline", "raw_value", "records"))
