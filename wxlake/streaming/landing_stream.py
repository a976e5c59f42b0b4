"""Structured Streaming over the landing log.

The landing log is a folder of Parquet files, each holding a batch of landed
responses with their metadata (``object_key``, ``run_id``, ``zip_code``,
``country_code``, ``fetched_at``, ``landed_at``, ``http_status``, ``body``), in
the order they landed.  Every job here reads it as a file stream with a
durable checkpoint: a restart resumes after the last committed micro-batch,
and a run with no new files changes nothing.  Sinks are written with
``foreachBatch`` so that a replayed micro-batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.operators import history, responses
from wxlake.plans import jobs
from wxlake.schemas import LANDED_DDL
from wxlake.session import pin_utc
from wxlake.sources import keyed


def append_to_log(landed: DataFrame, log_dir: str) -> None:
    """Land one batch of responses into the log as new files (what the collector does per run)."""
    landed.write.mode("append").parquet(log_dir)


def read_log(
    spark: SparkSession,
    log_dir: str,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """The landing log as a stream; consumed files are moved to ``archive_dir`` when given."""
    reader = spark.readStream.schema(LANDED_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(log_dir)


def _run(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --- incremental bronze -------------------------------------------------------


def ingest_incremental(
    spark: SparkSession,
    log_dir: str,
    lake_root: str,
    checkpoint: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume new landing files into bronze, rejects into quarantine.

    Each micro-batch runs the bronze job on its own responses; a code's
    partition is replaced only by a newer good response, so a late older
    response or a reject never replaces what bronze holds, and a replayed
    micro-batch rewrites the same rows.
    """
    pin_utc(spark)
    paths = jobs.LakePaths(lake_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        jobs.raw_to_bronze(batch, paths, batch_id=str(batch_id))

    _run(read_log(spark, log_dir, max_files_per_trigger, archive_dir), checkpoint, handle)


# --- quarantine -----------------------------------------------------------------

QUARANTINE_SCHEMA = (
    "object_key string, zip_code string, run_id bigint, http_status int, fetched_at timestamp, reason string"
)


def stream_quarantine(
    spark: SparkSession, log_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append each rejected object to the quarantine table exactly once, across restarts and replays."""
    pin_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed.append_new_keys(responses.quarantine_rejects(batch), table, QUARANTINE_SCHEMA, "object_key")

    _run(read_log(spark, log_dir, max_files_per_trigger), checkpoint, handle)


# --- latest forecast ------------------------------------------------------------

LATEST_SCHEMA = (
    "city_key string, forecast_datetime timestamp, weather_parameter string, temperature_celsius double, "
    "probability_of_precipitation double, rain_volume_last_3h_mm double, wind_direction string, "
    "issued_at timestamp, object_key string, forecast_date date"
)


def merge_latest_forecast(landed: DataFrame, table: str) -> None:
    """Merge newly landed good responses into the latest-forecast table.

    Per (city, instant) the rows of the newest issued response win (ties by
    object key); a newer response replaces the instant's whole row set.  The
    table is partitioned by forecast date and only touched dates are rewritten.
    """
    rows = history.issued_condition_rows(history.compact_good_objects(landed))
    incoming = history.newest_versions(rows).withColumn("forecast_date", keyed.forecast_date())

    def resolve(df: DataFrame) -> DataFrame:
        return history.newest_versions(df.drop("forecast_date")).withColumn("forecast_date", keyed.forecast_date())

    keyed.merge_partitions(incoming, table, LATEST_SCHEMA, "forecast_date", resolve)


def stream_latest_forecast(
    spark: SparkSession, log_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the latest-forecast table current from the landing stream, one merge per micro-batch."""
    pin_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest_forecast(batch, table)

    _run(read_log(spark, log_dir, max_files_per_trigger), checkpoint, handle)


def read_latest_forecast(spark: SparkSession, table: str) -> DataFrame:
    return keyed.read_or_empty(spark, table, LATEST_SCHEMA).select(*history.LATEST_COLUMNS)


# --- windowed counts --------------------------------------------------------------

HOURLY_SCHEMA = (
    "window_start timestamp, window_end timestamp, outcome string, zip string, n_objects bigint, hour_date date"
)


def stream_hourly_landings(
    spark: SparkSession,
    log_dir: str,
    table: str,
    checkpoint: str,
    lateness: str = "4 days",
    max_files_per_trigger: int | None = None,
) -> None:
    """Distinct objects per one-hour window of fetch time, outcome and code, kept in a keyed table.

    Event time is ``fetched_at`` with a watermark of ``lateness``; redelivered
    keys are dropped within the watermark.  The stateful aggregation runs in
    update mode and each micro-batch's updated counts replace their keys.
    """
    pin_utc(spark)
    events = read_log(spark, log_dir, max_files_per_trigger).withWatermark("fetched_at", lateness)
    unique = events.dropDuplicatesWithinWatermark(["object_key"])
    outcome = F.when(F.col("reason").isNull(), "good").otherwise("reject")
    judged = responses.classify(unique).select("fetched_at", "zip", outcome.alias("outcome"))
    counts = judged.groupBy(F.window("fetched_at", "1 hour"), "outcome", "zip").agg(
        F.count(F.lit(1)).alias("n_objects")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "outcome",
            "zip",
            "n_objects",
            F.to_date(F.col("window.start")).alias("hour_date"),
        )

        def resolve(df: DataFrame) -> DataFrame:
            return df.groupBy("window_start", "window_end", "outcome", "zip", "hour_date").agg(
                F.max("n_objects").alias("n_objects")
            )

        keyed.merge_partitions(updates, table, HOURLY_SCHEMA, "hour_date", resolve)

    _run(counts, checkpoint, handle, output_mode="update")


def read_hourly_landings(spark: SparkSession, table: str) -> DataFrame:
    rows = keyed.read_or_empty(spark, table, HOURLY_SCHEMA)
    return rows.groupBy("window_start", "window_end", "outcome").agg(
        F.sum("n_objects").cast("bigint").alias("n_objects"), F.count(F.lit(1)).alias("n_zips")
    )


RUN_SCHEMA = "run_id bigint, zip string, n_objects bigint, n_good bigint, last_landed_at timestamp, bucket int"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Runs are spread over this many table partitions.
RUN_BUCKETS = 16


def stream_run_progress(
    spark: SparkSession,
    log_dir: str,
    runs: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Live per-run progress: objects and good objects per run and code, updated as objects land.

    Objects outside runs are ignored; redelivered keys are dropped however late
    they come, and no object is too late to count.  The keys seen so far lie on
    disk, in Spark's RocksDB state store.  The run log is a static side of a
    stream-static join.
    """
    pin_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    events = (
        read_log(spark, log_dir, max_files_per_trigger)
        .where(F.col("run_id").isNotNull())
        .dropDuplicates(["object_key"])
        .join(runs.select("run_id"), "run_id", "left_semi")
    )
    judged = responses.classify(events).select("run_id", "zip", "landed_at", F.col("reason").isNull().alias("good"))
    counts = judged.groupBy("run_id", "zip").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if("good").alias("n_good"),
        F.max("landed_at").alias("last_landed_at"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("bucket", F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).cast("int"))

        def resolve(df: DataFrame) -> DataFrame:
            return df.groupBy("run_id", "zip", "bucket").agg(
                F.max("n_objects").alias("n_objects"),
                F.max("n_good").alias("n_good"),
                F.max("last_landed_at").alias("last_landed_at"),
            )

        keyed.merge_partitions(updates, table, RUN_SCHEMA, "bucket", resolve)

    _run(counts, checkpoint, handle, output_mode="update")


def read_run_progress(spark: SparkSession, table: str, runs: DataFrame) -> DataFrame:
    rows = keyed.read_or_empty(spark, table, RUN_SCHEMA)
    per_run = rows.groupBy("run_id").agg(
        F.sum("n_objects").cast("bigint").alias("n_objects"),
        F.sum("n_good").cast("bigint").alias("n_good"),
        F.count_if(F.col("n_good") > 0).alias("n_zips"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return per_run.join(runs.select("run_id", "scheduled_for"), "run_id", "left").select(
        "run_id", "scheduled_for", "n_objects", "n_good", "n_zips", "last_landed_at"
    )


# --- silent postal codes ------------------------------------------------------------

HEARD_SCHEMA = "zip string, hour timestamp, first_good timestamp, last_good timestamp, last_seen timestamp, hour_date date"
SILENT_HOURS = 24


def stream_silent_codes(
    spark: SparkSession, log_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep, per postal code and hour of fetch time, when good responses were first and last fetched.

    No silence fits into an hour, so this is all that is needed to tell silences, and
    it grows with codes and hours, not with responses.  Firsts and lasts of one hour
    can be merged in any order and more than once: late and repeated deliveries,
    replays and restarts lead to the same table.
    """
    pin_utc(spark)

    def merged(df: DataFrame) -> DataFrame:
        return df.groupBy("zip", "hour", "hour_date").agg(
            F.min("first_good").alias("first_good"), F.max("last_good").alias("last_good"), F.max("last_seen").alias("last_seen")
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        good_at = F.when(F.col("reason").isNull(), F.col("fetched_at"))
        heard = responses.classify(batch).select(
            "zip",
            F.date_trunc("hour", "fetched_at").alias("hour"),
            good_at.alias("first_good"),
            good_at.alias("last_good"),
            F.col("fetched_at").alias("last_seen"),
            F.to_date("fetched_at").alias("hour_date"),
        )
        keyed.merge_partitions(merged(heard), table, HEARD_SCHEMA, "hour_date", merged)

    _run(read_log(spark, log_dir, max_files_per_trigger), checkpoint, handle)


def read_silent_codes(spark: SparkSession, table: str, hours: int = SILENT_HOURS) -> DataFrame:
    """zip_code, silent_from, silent_until, hours: every time of more than ``hours`` without a good response.

    A silence that lasts has no end; it counts once the newest response of any code
    is that much later.  Each day of a code is looked at by itself first, so windows
    over a whole code hold one row for each of its days.
    """
    heard = keyed.read_or_empty(spark, table, HEARD_SCHEMA)
    now = heard.agg(F.max("last_seen")).first()[0]
    good = heard.where("first_good is not null")
    in_day, by_day = Window.partitionBy("zip", "hour_date").orderBy("hour"), Window.partitionBy("zip").orderBy("hour_date")
    within = good.select("zip", F.col("last_good").alias("start"), F.lead("first_good").over(in_day).alias("end")).where("end is not null")
    days = good.groupBy("zip", "hour_date").agg(F.min("first_good").alias("first"), F.max("last_good").alias("last"))
    between = days.select("zip", F.col("last").alias("start"), F.lead("first").over(by_day).alias("end"))
    limit = F.expr(f"INTERVAL {hours} HOURS")
    silences = within.unionByName(between).where(F.coalesce("end", F.lit(now).cast("timestamp")) > F.col("start") + limit)
    length = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(3.6e9)
    return silences.select(F.col("zip").alias("zip_code"), F.col("start").alias("silent_from"), F.col("end").alias("silent_until"), length.alias("hours"))
