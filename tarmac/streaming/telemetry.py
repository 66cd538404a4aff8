"""Structured Streaming jobs over telemetry and the violation feed.

Sources are folders of Parquet files read with the declared schema.  Every
job keeps a checkpoint, so stopping and restarting it neither loses nor
repeats rows:

* each batch is reduced to the rows whose id earlier batches have not stored
  yet.  Copies of a row share its activity day, so only the ids stored for the
  batch's days are compared, and a copy counts once however late it comes.  No row is
  too late: there is no watermark;
* rows lie under the number of their batch, so a batch that is replayed after a failure
  finds the same new rows and replaces its own;
* daily totals are kept as each batch's own sums, which are added up when they are
  read.  No batch reads older rows to add them up again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.columns import device_type, fuel_type, norm_type
from ..plans.violations import label_events
from ..sources.schemas import EQUIP_LOGS, VIOLATIONS

INGEST_COLUMNS = [f.name for f in EQUIP_LOGS.fields] + ["day"]


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def clean_zone(c: str):
    z = F.trim(F.col(c))
    return F.when(z.isin("None", ""), F.lit(None).cast("string")).otherwise(z)


def normalize_telemetry(rows: DataFrame) -> DataFrame:
    """Normalise type, zones and activity day."""
    return rows.withColumns({
        "type": norm_type("type"),
        "f_ref_id": clean_zone("f_ref_id"),
        "t_ref_id": clean_zone("t_ref_id"),
        "day": F.to_date("f_log_date"),
    }).select(*INGEST_COLUMNS)


def stored_rows(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows of a table under its declared schema; none if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        # the filter lets Spark drop the empty side of a join or union when it plans
        return spark.createDataFrame([], schema).where(F.lit(False))


def append_new(rows: DataFrame, batch: int, table: str, key: str) -> DataFrame:
    """Store the rows whose ``key`` no earlier batch has stored, and return them.

    ``table`` is partitioned by ``day`` and ``batch``; a repeated batch replaces its own rows.
    """
    spark, schema = rows.sparkSession, StructType(rows.schema.fields + [StructField("batch", LongType())])
    rows = rows.dropDuplicates([key]).persist()
    try:
        days = [row[0] for row in rows.select("day").distinct().collect()]
        before = stored_rows(spark, table, schema).where(F.col("day").isin(days) & (F.col("batch") < batch))
        if days:
            (rows.join(before.select(key), key, "left_anti").select(*rows.columns, F.lit(batch).alias("batch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(table))
    finally:
        rows.unpersist()
    return stored_rows(spark, table, schema).where(F.col("day").isin(days) & (F.col("batch") == batch))


def add_sums(sums: DataFrame, batch: int, out: str) -> None:
    """Keep one batch's sums by device and day; repeating the batch replaces them."""
    sums.coalesce(1).write.mode("overwrite").parquet(f"{out}/batches/batch={batch}")


def read_sums(spark: SparkSession, out: str, figure: str) -> DataFrame:
    """The sums of all batches: (airport, day, dev_id, ``figure``)."""
    schema = f"airport int, day date, dev_id string, {figure} long, batch long"
    folded = stored_rows(spark, f"{out}/folded", schema)
    last = folded.agg(F.max("batch")).first()[0]
    rows = stored_rows(spark, f"{out}/batches", schema)
    if last is not None:
        rows = rows.where(F.col("batch") > last).unionByName(folded.where(F.col("batch") == last))
    return rows.groupBy("airport", "day", "dev_id").agg(F.sum(figure).alias(figure))


def fold_sums(spark: SparkSession, out: str, figure: str) -> None:
    """Add up the sums of all batches so far into one table, so that later reads open few files.

    Run it now and then while the stream is stopped.  Files that it replaces are no longer read.
    """
    last = stored_rows(spark, f"{out}/batches", "batch long").agg(F.max("batch")).first()[0]
    if last is not None:
        read_sums(spark, out, figure).write.mode("overwrite").parquet(f"{out}/folded/batch={last}")


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_telemetry_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Stream telemetry into a clean activity table partitioned by activity day."""
    clean = normalize_telemetry(read_stream(spark, source, EQUIP_LOGS, max_files_per_trigger))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, batch_id, out, "log_id")
    return _run(clean.writeStream.foreachBatch(ingest), checkpoint, available_now)


def clean_rows(out: str) -> str:
    """Where a job that keeps daily totals in ``out`` keeps the rows behind them."""
    return out.rstrip("/") + "-rows"


def ignition_hours_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Running daily engine-on hours per device from streamed telemetry.

    Copies of a row agree in type and duration, so only rows that count are compared and kept, with
    the columns behind the totals.
    """
    clean = normalize_telemetry(read_stream(spark, source, EQUIP_LOGS, max_files_per_trigger))
    engine_on = (clean.where((F.col("type") == "ig_on") & F.col("duration").isNotNull())
                 .select("log_id", "operation_unit", "day", "dev_id", "duration"))

    def update(batch: DataFrame, batch_id: int) -> None:
        new = append_new(batch, batch_id, clean_rows(out), "log_id")
        add_sums(new.groupBy(F.col("operation_unit").alias("airport"), "day", "dev_id")
                 .agg(F.sum("duration").alias("seconds")), batch_id, out)
    return _run(engine_on.writeStream.foreachBatch(update), checkpoint, available_now)


def overspeed_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Running daily speeding-event counts per device from the violation feed.

    Events count on the day of ``start_time`` however late they are logged;
    a violation delivered twice counts once.
    """
    feed = read_stream(spark, source, VIOLATIONS, max_files_per_trigger)
    events = feed.withColumn("day", F.to_date("start_time")).where(norm_type("type") == "overspeed")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = append_new(batch, batch_id, clean_rows(out), "violation_id")
        add_sums(new.groupBy("airport", "day", "dev_id").agg(F.count(F.lit(1)).alias("events")), batch_id, out)
    return _run(events.writeStream.foreachBatch(update), checkpoint, available_now)


# What a device does, whether its engine runs and where it is, each with the time and id of the row that
# told it.  The greater of two such values is the later one, so states merge in any order.
PLACE = "f_log_date timestamp_ntz, log_id long"
BOARD = (
    f"dev_id string, latest struct<{PLACE}, type string, operation_name string, flight_pk long, activity_completed int>, "
    f"engine struct<{PLACE}, type string>, zone struct<{PLACE}, zone string>, last_heard timestamp_ntz")
STATES = ["latest", "engine", "zone", "last_heard"]


def merged_states(states: DataFrame) -> DataFrame:
    """One state for each device: of every part the latest."""
    return states.groupBy("dev_id").agg(*[F.max(c).alias(c) for c in STATES])


def device_states(rows: DataFrame) -> DataFrame:
    """The state that each telemetry row tells by itself."""
    place = ["f_log_date", "log_id"]
    zone = clean_zone("t_ref_id")
    kind = norm_type("type")
    return rows.where(F.col("dev_id") != "BLOCK").withColumn("type", kind).select(
        "dev_id", F.struct(*place, "type", "operation_name", "flight_pk", "activity_completed").alias("latest"),
        F.when(F.col("type").isin("ig_on", "ig_off"), F.struct(*place, "type")).alias("engine"),
        F.when((F.col("type") == "movement") & zone.isNotNull(), F.struct(*place, zone.alias("zone"))).alias("zone"),
        F.col("s_log_date").alias("last_heard"))


def board_slots(spark: SparkSession, out: str, slots: tuple[int, ...] = (0, 1)) -> DataFrame:
    """The stored states of both copies of the board, or of one."""
    parts = [stored_rows(spark, f"{out}/slot-{slot}", BOARD) for slot in slots]
    return reduce(DataFrame.unionByName, parts)


def device_state_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """A live board of all devices from streamed telemetry.

    The states that a batch's rows tell are merged with the board of the batch before, all at once.  The
    board has two copies, written in turn: while one is replaced the other stays whole, and a repeated
    batch starts from the same copy again.  Late, re-sent and replayed rows change nothing that is newer.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        before = board_slots(batch.sparkSession, out, ((batch_id + 1) % 2,))
        merged_states(batch.unionByName(before)).write.mode("overwrite").parquet(f"{out}/slot-{batch_id % 2}")
    # a batch comes with all columns of its stream, so the stream itself is cut to what the board needs
    states = device_states(read_stream(spark, source, EQUIP_LOGS, max_files_per_trigger))
    return _run(states.writeStream.foreachBatch(update), checkpoint, available_now)


# ---------------------------------------------------------------- readers

def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Rows committed so far by :func:`ingest_telemetry_stream`."""
    return spark.read.parquet(out).select(*INGEST_COLUMNS)


def read_ignition_hours(spark: SparkSession, out: str) -> DataFrame:
    """Daily engine-on hours kept by :func:`ignition_hours_stream`."""
    return read_sums(spark, out, "seconds").select(
        "airport", "day", "dev_id", device_type("dev_id").alias("device_type"), fuel_type("dev_id").alias("fuel"),
        (F.col("seconds") / 3600.0).alias("hours"))


def read_overspeed_counts(spark: SparkSession, out: str, equipment: DataFrame) -> DataFrame:
    """Daily event counts kept by :func:`overspeed_counts_stream`, with labels of the device master."""
    return label_events(read_sums(spark, out, "events"), equipment)


def read_device_board(spark: SparkSession, out: str) -> DataFrame:
    """What :func:`device_state_stream` knows of each device."""
    state = F.col("latest")
    return merged_states(board_slots(spark, out)).select(
        "dev_id", "latest.log_id", "latest.type", "latest.operation_name", "latest.flight_pk",
        F.col("latest.f_log_date").alias("since"), (state["activity_completed"] == 0).alias("in_progress"),
        F.substring("engine.type", 4, 3).alias("engine"), "zone.zone", "last_heard")
