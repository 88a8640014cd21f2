"""Streaming versions of the batch jobs, fed by files arriving in folders.

Every job takes its source folders, a sink location and a checkpoint
location from the caller; the checkpoint records which files were
consumed, so a stopped job resumes where it left off without losing or
repeating input.  ``available_now=True`` processes whatever has arrived and
stops (useful for scheduled runs and tests); otherwise the query keeps
running with a processing-time trigger.

Jobs whose result changes with later rows append what each micro-batch holds as
plain Parquet, and the function beside the job joins it to the current state on
reading.  A batch that is repeated after a failure, or a stream that starts over with
a new checkpoint, only repeats rows there, which changes no result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablecraft.operators.ranking import best_per_key
from tablecraft.plans.civic import EVENT_SCHEMA, latest_versions
from tablecraft.plans.drives import DRIVE_DAYS_SCHEMA, reported_days, silences
from tablecraft.plans.fires import MODIS_SCHEMA, VIIRS_SCHEMA, align_score_feed, align_text_feed
from tablecraft.plans.usage import SESSION_GAP, joined_sessions, session_pieces

USER_EVENTS_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def _file_stream(spark: SparkSession, folder: str, schema: StructType | str, fmt: str,
                 files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def _append_to(target: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each prepared micro-batch to the Parquet folder ``target``."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        prepare(batch).write.mode("append").parquet(target)

    return handle


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def drive_failure_counts_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                                fmt: str = "parquet", files_per_batch: int | None = None,
                                available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep per-model drive-day and failure counts current as snapshot files arrive.

    The running counts live in the stream's state store (one row per model);
    each micro-batch appends the models it changed (update mode) to ``target``,
    which :func:`drive_failure_counts` reads.  The number of state partitions
    is ``spark.sql.shuffle.partitions`` when the checkpoint is first created
    and stays fixed for that checkpoint.
    """
    days = _file_stream(spark, source, DRIVE_DAYS_SCHEMA, fmt, files_per_batch)
    counts = days.groupBy("model").agg(
        F.count(F.lit(1)).alias("drive_days"),
        F.count_if(F.col("failure") == 1).alias("failures"),
    ).withColumn("failure_rate", F.col("failures") / F.col("drive_days"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_to(target)))
    return _start(writer, available_now, interval)


def drive_failure_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current counts of each model: those with most drive-days, since counts only grow."""
    return best_per_key(spark.read.parquet(target), ["model"], ["drive_days"])


def drive_silence_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                         fmt: str = "parquet", files_per_batch: int | None = None,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Note the days on which drives report in ``target``, from which :func:`silence_alarms` tells who fell silent."""
    days = _file_stream(spark, source, DRIVE_DAYS_SCHEMA, fmt, files_per_batch)
    writer = days.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_append_to(target, reported_days))
    return _start(writer, available_now, interval)


def silence_alarms(spark: SparkSession, target: str, days: int = 7) -> DataFrame:
    """The alarms that stand now, one per silence; those that late snapshots refute are gone."""
    return silences(spark.read.parquet(target), days)


def fire_detections_stream(spark: SparkSession, viirs_source: str, modis_source: str, sink: str,
                           checkpoint: str, *, fmt: str = "parquet", files_per_batch: int | None = None,
                           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Align both fire feeds as their files arrive and append the rows to a Parquet sink.

    The file sink records committed files in its own log, so readers of
    ``sink`` never see a partial or repeated batch.
    """
    viirs = align_text_feed(_file_stream(spark, viirs_source, VIIRS_SCHEMA, fmt, files_per_batch))
    modis = align_score_feed(_file_stream(spark, modis_source, MODIS_SCHEMA, fmt, files_per_batch))
    merged = viirs.unionByName(modis)
    writer = (merged.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _start(writer, available_now, interval)


def civic_events_upsert_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                               fmt: str = "parquet", files_per_batch: int | None = None,
                               available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append arriving civic event versions to ``target``, which :func:`current_civic_events` reads."""
    events = _file_stream(spark, source, EVENT_SCHEMA, fmt, files_per_batch)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_append_to(target))
    return _start(writer, available_now, interval)


def current_civic_events(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of each event, so versions that arrive late never hide newer ones."""
    return latest_versions(spark.read.parquet(target))


def user_sessions_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *, gap: str = SESSION_GAP,
                         fmt: str = "parquet", files_per_batch: int | None = None,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Turn arriving events into pieces of sessions, appended to ``target``, which :func:`current_sessions` reads."""
    events = _file_stream(spark, source, USER_EVENTS_SCHEMA, fmt, files_per_batch)
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_append_to(target, lambda batch: session_pieces(batch, gap))))
    return _start(writer, available_now, interval)


def current_sessions(spark: SparkSession, target: str, gap: str = SESSION_GAP) -> DataFrame:
    """All sessions so far.

    Late events count however late they are, and may join two sessions into one, so
    the result equals that of the batch job over the same events.
    """
    return joined_sessions(spark.read.parquet(target), gap)
