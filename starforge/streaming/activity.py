"""Daily web activity, kept up to date from a stream of session rows.

Sessions arrive as rows that may be resent, updated (the same session id with
a longer duration) or late by any amount.  Each micro-batch is merged into a
table with one row per session: its earliest day, its customers and its longest
duration.  These do not depend on the order of arrival and do not change when
rows come again, so a replayed batch is harmless, and a session whose rows lie
in two months still counts once.  Session ids rise over time, so a batch
rewrites few partitions of the table.

Daily activity is an aggregate of that table and always current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.timestamps import date_key
from starforge.operators.merge import SPAN, merge, stored
from starforge.sources.schemas import source_schema

SESSIONS = "session_id bigint, date_sk int, customers array<bigint>, duration_seconds int"


def session_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``web_session`` source of ``folder`` read as a stream with its declared schema.

    Reads files whose name begins with the source's, and all files of such folders.
    """
    reader = spark.readStream.schema(source_schema("web_session"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/web_session*")


def merge_sessions(rows: DataFrame, root: str, batch: int, span: int = SPAN) -> DataFrame:
    """Merge raw session rows into the session table under ``root`` as batch number ``batch``."""
    customers = F.filter(F.array("customer_id"), lambda c: c.isNotNull())
    delivery = rows.select("session_id", date_key("started_at").alias("date_sk"), customers.alias("customers"), "duration_seconds")
    combine = {"date_sk": F.min("date_sk"), "duration_seconds": F.max("duration_seconds"),
               "customers": F.array_distinct(F.flatten(F.collect_set("customers")))}
    return merge(delivery, f"{root}/sessions", f"{root}/batches/{batch}", "session_id", span, combine=combine)


def read_online_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per day: sessions, distinct identified users and summed durations (NULL when none is reported)."""
    sessions = stored(spark, f"{root}/sessions", SESSIONS)
    # a session has a row for each further customer, which counts towards the users only
    rows = sessions.select("date_sk", "duration_seconds", F.posexplode_outer("customers").alias("at", "customer_id"))
    first = F.coalesce("at", F.lit(0)) == 0
    return rows.groupBy("date_sk").agg(
        F.count_if(first).alias("n_sessions"), F.count_distinct("customer_id").alias("n_users"),
        F.sum(F.when(first, F.col("duration_seconds"))).cast("bigint").alias("total_duration_seconds"))


def run_online_activity(spark: SparkSession, folder: str, root: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Stream the ``web_session`` source of ``folder`` into the session table; returns the started query."""
    stream = session_stream(spark, folder, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda rows, batch: merge_sessions(rows, root, batch) and None)
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
