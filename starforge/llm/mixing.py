"""Mix the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words by its weight, at most ``most`` times
its own size; what a source cannot take is shared among the others.  Inside a
source every document is expected target / size times.  The running sum of
these expected copies, plus one random offset, crosses a whole number once for
each copy that the mix takes.  Documents stand in order of size, so that large
and small ones are taken evenly and the words taken come near the target.

The running sum needs only a document's position in its source.  Positions come
from one distributed numbering of all documents, so no task holds a source.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.frames import read, row_key, saved
from starforge.llm.words import WORD
from starforge.operators.keys import surrogate_key

WEIGHTS = (1, 2, 3)
MOST = 3


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn.  Filling
    all sources in step with their weights, those with the smallest capacity
    for their weight are full first; ``level`` is what a unit of weight gets
    once all sources before a row are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    full = Window.orderBy("__full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sources.withColumn("__weight", weight)
        .withColumn("__capacity", F.col("source_size") * float(most))
        .withColumn("__full_at", F.col("__capacity") / F.col("__weight"))
        .withColumn("__before", F.coalesce(F.sum("__capacity").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("__open", F.sum("__weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("__level", (F.sum("source_size").over(everything) - F.col("__before")) / F.col("__open"))
        .withColumn("__share", F.max(F.when(F.col("__full_at") > F.col("__level"), F.col("__level"))).over(everything))
        .withColumn("target", F.least("__capacity", F.coalesce(F.col("__weight") * F.col("__share"), F.col("__capacity"))))
        .drop("__weight", "__capacity", "__full_at", "__before", "__open", "__level", "__share")
    )


def copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    Returns key, doc_id, size, source_size, target and copies, one row per row
    of ``docs`` (doc_id, text, source; other columns are ignored).  A null or
    empty text has size 0 and adds nothing; a null source is a source of its
    own.  Repeated rows are documents of their own.  An empty table gives an
    empty result.  The same input and seed give the same copies.
    """
    sized = saved(
        docs.select(
            row_key().alias("key"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sources, weights, most).withColumn("__start", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = surrogate_key(sized.withColumn("__order", F.xxhash64("key")), ["source", "size", "__order"], "__at", start=0)
    offset = F.lit(random.Random(seed).randrange(1024) / 1024)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    at = F.col("__at") - F.col("__start")
    crossed = F.floor((at + 1) * expected + offset) - F.floor(at * expected + offset)
    return (
        numbered.alias("d")
        .join(targets.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("key", "doc_id", "size", "source_size", "target", crossed.cast("long").alias("copies"))
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST, seed: int = 11) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; equal rows are taken equally often."""
    taken = copies(docs, weights, most, seed).groupBy("key").agg(F.max("copies").alias("__copies")).where("__copies > 0")
    columns = docs.columns
    return (
        docs.withColumn("__key", row_key())
        .join(taken.withColumnRenamed("key", "__key"), "__key")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*columns)
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return copies(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
