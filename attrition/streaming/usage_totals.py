"""Minutes and calls per user, kept up to date while call records load.

Each micro-batch keeps, per call, the version that counts, and looks up only
those stored calls that it loads again.  A new call adds its minutes; a call
that is loaded again with other values takes its earlier minutes back first.
The changes per user are stored batch by batch, and their sum is the total.  A
batch writes folders of its own, so one that is repeated after a failure
replaces what it wrote, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition.operators.retention import call_quality
from attrition.session import prepare_session
from attrition.sources.tables import CALL_RECORDS, stream_path
from attrition.spec import CALL_TYPES
from attrition.streaming.serving import StreamOptions, triggered

#: A version of a call.  Of two versions the smaller one counts, compared field by field: the one loaded last, ties as in ``clean_calls``.
#: ``counts_as`` is the listed call type, or empty for a call that can't be used.
VERSION = ("struct<age: long, no_user: int, user: long, no_start: int, start: long, no_type: int, written: string, no_duration: int, "
           "duration: double, counts_as: string>")

#: Shorter calls are added up as decimals, so that minutes taken back leave no rounding error behind.
EXACT_BELOW = 1e12


def call_versions(calls: DataFrame, call_types: Sequence[str] = CALL_TYPES) -> DataFrame:
    """Call_id and ``now``, a ``VERSION`` without null fields."""
    listed, reason = call_quality(call_types)
    duration, zero = F.col("Duration"), F.lit(0)
    version = F.struct(
        F.coalesce(-F.unix_micros("Loaded_at"), F.lit(2**63 - 1)).alias("age"),
        F.col("User_id").isNull().cast("int").alias("no_user"), F.coalesce("User_id", zero).alias("user"),
        F.col("Start_time").isNull().cast("int").alias("no_start"), F.coalesce(F.unix_micros("Start_time"), zero).alias("start"),
        F.col("Call_type").isNull().cast("int").alias("no_type"), F.coalesce("Call_type", F.lit("")).alias("written"),
        F.when(duration.isNull(), 2).when(F.isnan(duration), 1).otherwise(0).alias("no_duration"),
        F.coalesce(F.nanvl(duration, F.lit(0.0)), F.lit(0.0)).alias("duration"),
        F.when(reason.isNull(), listed).otherwise("").alias("counts_as"))
    return calls.select("Call_id", version.cast(VERSION).alias("now"))


def changed_calls(loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """The calls of which another version counts now: Call_id, now, and before (null for a new call).

    ``loaded`` has one version per call, ``stored`` those that have counted so far.
    """
    # New calls mostly have ids of their own range, so most of the stored files are skipped.
    low, high = loaded.agg(F.min("Call_id"), F.max("Call_id")).first()
    near = stored.where(F.col("Call_id").between(low, high) | F.col("Call_id").isNull())
    again = loaded.select(F.col("Call_id").alias("id"))
    before = (near.join(again, F.col("Call_id").eqNullSafe(F.col("id")), "left_semi")
              .groupBy(F.col("Call_id").alias("id")).agg(F.min("now").alias("before")))
    return (loaded.join(before, F.col("Call_id").eqNullSafe(F.col("id")), "left").drop("id")
            .where(F.col("before").isNull() | (F.col("now") < F.col("before"))))


def user_changes(changed: DataFrame) -> DataFrame:
    """User_id, Call_type, Duration and Calls: -1 for a usable version that counted before, 1 for one that counts now."""
    versions = changed.select("now.*", F.lit(1).alias("Calls")).unionAll(changed.where("before is not null").select("before.*", F.lit(-1)))
    return versions.where("counts_as != ''").select(
        F.when(F.col("no_user") == 0, F.col("user")).alias("User_id"), F.col("counts_as").alias("Call_type"), F.col("duration").alias("Duration"), "Calls")


def total_changes(changes: DataFrame, call_types: Sequence[str] = CALL_TYPES) -> DataFrame:
    """Per user and call type: minutes as an exact decimal, minutes of longer calls, and calls."""
    duration, sign = F.col("Duration"), F.col("Calls")
    exact = F.when(duration < EXACT_BELOW, duration).cast("decimal(27,15)")
    aggs = []
    for name in call_types:
        of_type = F.col("Call_type") == name
        aggs += [F.sum(F.when(of_type, F.when(sign < 0, -exact).otherwise(exact))).alias(f"{name}_exact"),
                 F.sum(F.when(of_type & (duration >= EXACT_BELOW), duration * sign)).alias(f"{name}_long"),
                 F.coalesce(F.sum(F.when(of_type, sign)), F.lit(0)).alias(f"{name}_Calls")]
    return changes.groupBy("User_id").agg(*aggs)


def start_usage_totals(spark: SparkSession, calls_path: str, folder: str, options: StreamOptions = StreamOptions(),
                       call_types: Sequence[str] = CALL_TYPES) -> list[StreamingQuery]:
    """Start the query; ``folder`` keeps the calls, the changes per user and the checkpoint."""
    prepare_session(spark)
    reader = spark.readStream.schema(CALL_RECORDS)
    if options.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", options.max_files_per_trigger)
    calls, changes = os.path.join(folder, "calls"), os.path.join(folder, "user_changes")

    def add(batch: DataFrame, batch_id: int) -> None:
        session, own = batch.sparkSession, f"batch={batch_id}"
        loaded = call_versions(batch, call_types).groupBy("Call_id").agg(F.min("now").alias("now"))
        if batch_id:
            loaded = loaded.persist()
            changed = changed_calls(loaded, session.read.parquet(calls).where(F.col("batch") < batch_id))
        else:
            changed = loaded.withColumn("before", F.lit(None).cast(VERSION))
        changed.write.mode("overwrite").parquet(os.path.join(calls, own))
        if batch_id:
            loaded.unpersist()
        total_changes(user_changes(session.read.parquet(os.path.join(calls, own))), call_types).write.mode("overwrite").parquet(os.path.join(changes, own))

    writer = reader.parquet(stream_path(calls_path)).writeStream.option("checkpointLocation", os.path.join(folder, "_checkpoints", "calls"))
    return [triggered(writer.foreachBatch(add), options).start()]


def usage_totals(spark: SparkSession, folder: str, call_types: Sequence[str] = CALL_TYPES) -> DataFrame:
    """The stored totals: User_id, then ``<type>_Mins`` and ``<type>_Calls`` per call type, for users with usable calls."""
    changes = spark.read.parquet(os.path.join(folder, "user_changes"))
    totals = changes.groupBy("User_id").agg(*[F.sum(c).alias(c) for c in changes.columns if c not in ("User_id", "batch")])
    columns = []
    for name in call_types:
        minutes = F.coalesce(F.col(f"{name}_exact").cast("double"), F.lit(0.0)) + F.coalesce(f"{name}_long", F.lit(0.0))
        columns += [minutes.alias(f"{name}_Mins"), F.col(f"{name}_Calls")]
    return totals.where(" + ".join(f"`{name}_Calls`" for name in call_types) + " > 0").select("User_id", *columns)
