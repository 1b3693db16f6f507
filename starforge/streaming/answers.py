"""Current survey answers, kept up to date from a stream of responses.

Each micro-batch is merged into a table with one row per survey id.  The latest
answer wins whatever the order of arrival, and a batch that is replayed after
a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.timestamps import utc_timestamp
from starforge.operators.merge import SPAN, merge, stored
from starforge.sources.schemas import source_schema

ANSWERS = "nps_id bigint, responded_at timestamp_ntz, channel_id bigint, customer_id bigint, score int"


def answers_from_responses(responses: DataFrame) -> DataFrame:
    """Raw survey rows in the answer table's shape, with the response time as a UTC instant."""
    return responses.select(
        "nps_id", utc_timestamp("responded_at").alias("responded_at"), "channel_id", "customer_id", "score"
    )


def latest() -> Column:
    """Greater for the answer that wins: the latest, then the higher score, then smaller ids, always before missing values."""
    keys = {"responded_at": F.col("responded_at"), "score": F.col("score"), "channel_id": -F.col("channel_id"), "customer_id": -F.col("customer_id")}
    return F.struct(*[x for c, key in keys.items() for x in (F.col(c).isNotNull(), key)])


def latest_answers(answers: DataFrame) -> DataFrame:
    """One row per survey id: the winning answer among the given rows."""
    rest = F.struct("responded_at", "channel_id", "customer_id", "score")
    return answers.groupBy("nps_id").agg(F.max_by(rest, latest()).alias("answer")).select("nps_id", "answer.*")


def merge_answers(responses: DataFrame, root: str, batch: int, span: int = SPAN) -> DataFrame:
    """Merge raw survey rows into the answer table under ``root`` as batch number ``batch``."""
    return merge(answers_from_responses(responses), f"{root}/answers", f"{root}/batches/{batch}", "nps_id", span, latest())


def current_answers(spark: SparkSession, root: str) -> DataFrame:
    """The answer table under ``root``."""
    return stored(spark, f"{root}/answers", ANSWERS)


def run_answer_stream(spark: SparkSession, folder: str, root: str, available_now: bool = True):
    """Stream the ``nps_response`` source of ``folder`` into the answer table; returns the started query."""
    stream = spark.readStream.schema(source_schema("nps_response")).parquet(f"{folder.rstrip('/')}/nps_response*")
    writer = stream.writeStream.foreachBatch(lambda rows, batch: merge_answers(rows, root, batch) and None)
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
