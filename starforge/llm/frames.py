"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.llm.words import Texts, chunks, texts_of
from starforge.operators.keys import checkpoint_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows apart that share a doc_id; equal rows have equal keys, and it is never null."""
    return F.struct(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("hash")
    )


def map_texts(
    docs: DataFrame, function: Callable[[pa.RecordBatch, Texts], dict[str, Any]], schema: str, text: str = "text"
) -> DataFrame:
    """Run ``function(rows, texts)`` over slices of about a megabyte of text.

    The function returns the output columns as arrays; their length is free.
    """
    names = [f.name for f in StructType.fromDDL(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, text):
                found = function(rows, texts_of(rows.column(text)))
                yield pa.RecordBatch.from_arrays([pa.array(found[n]) for n in names], names)

    return docs.mapInArrow(run, schema)
