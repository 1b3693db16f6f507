"""Reading raw sources and writing warehouse tables.

Sources are read lazily with their declared schema: columns are bound by name
and cast to the declared type, so a file with extra or reordered columns still
reads correctly and a missing column is an error at plan time.  Nothing is
trimmed, dropped or deduplicated on read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from starforge.sources.schemas import ALL_SOURCES, SOURCE_NAMES, source_schema

# Fields read as missing from CSV exports, compared exactly.
DEFAULT_NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null")
#: Added to tables read from CSV on demand: the fields that do not fit their column's type.
SET_ASIDE = "set_aside"


class MissingSourceError(FileNotFoundError):
    """A declared source is absent from the input folder."""


def conform_to_schema(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns by name, in declared order, cast to the declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _source_path(folder: str, name: str, fmt: str) -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _fitted(text: Column, kind: DataType) -> Column:
    """A field as a whole or decimal number; NULL if it is none, too large, or has more decimals than its type."""
    scale = kind.scale if isinstance(kind, DecimalType) else 0
    shape = rf"^[+-]?(\d+(\.\d{{0,{scale}}}0*)?|\.\d{{1,{max(scale, 1)}}}0*)$"
    plain = F.trim(text)
    return F.when(plain.rlike(shape), plain.try_cast(f"decimal(38,{scale})").try_cast(kind))


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
    multiline: bool = True,
    set_aside: bool = False,
) -> DataFrame:
    """Read CSV files with a header row.

    Columns are read as text by header name and then converted to ``schema``
    when one is given, so the column order of the file does not matter.  Text
    stays as it is, with spaces and leading zeros.  Whole numbers may be written like
    ``3.0``; a value that does not fit its type is never cut or rounded, but
    read as NULL.  ``set_aside`` adds a column of that name, an array of these
    values with their columns.

    ``multiline`` allows line breaks in quoted text.  Spark then reads each file in one
    task, so large tables should come in several files; without it, files are split.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", schema is None)
        .csv(path)
    )
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    cols, misfits = [], []
    for f in schema.fields:
        text = F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name))
        if isinstance(f.dataType, StringType):
            cols.append(text.alias(f.name))
            continue
        value = _fitted(text, f.dataType)
        cols.append(value.alias(f.name))
        misfits.append(F.when(text.isNotNull() & value.isNull(), F.struct(F.lit(f.name).alias("column"), text.alias("text"))))
    if set_aside:
        cols.append(F.filter(F.array(*misfits), lambda x: x.isNotNull()).alias(SET_ASIDE))
    return df.select(*cols)


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source with its declared schema; an absent source is an error."""
    path = _source_path(folder, name, fmt)
    if not exists(spark, path):
        raise MissingSourceError(f"source {name!r} not found at {path}")
    schema = source_schema(name)
    if fmt == "csv":
        return csv_scan(spark, path, schema)
    return conform_to_schema(spark.read.format(fmt).load(path), schema, name)


def read_sources(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = SOURCE_NAMES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named raw sources (all twelve by default) as a name -> DataFrame mapping."""
    return {n: read_source(spark, folder, n, fmt) for n in names}


def ingest_csv(spark: SparkSession, folder: str, target: str, names: Iterable[str] = ALL_SOURCES) -> DataFrame:
    """Load CSV sources into typed tables under ``target``; values that did not fit, as table, column and text.

    Sources lie in ``folder`` as ``<name>.csv``, a file or a folder of files; a
    missing one is an error before anything is written.  Each is parsed once:
    its misfits are stored beside its columns and returned from there.
    """
    for name in names:
        if not exists(spark, _source_path(folder, name, "csv")):
            raise MissingSourceError(f"source {name!r} not found in {folder}")
    found = None
    for name in names:
        rows = csv_scan(spark, _source_path(folder, name, "csv"), source_schema(name), set_aside=True)
        write_table(rows, _source_path(target, name, "parquet"))
        stored = spark.read.parquet(_source_path(target, name, "parquet"))
        misfits = stored.select(F.lit(name).alias("table"), F.inline(SET_ASIDE))
        found = misfits if found is None else found.unionByName(misfits)
    return found


def column_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, code points of all texts, and the sum of all numbers; one pass a table."""
    parts = None
    for name, df in tables.items():
        totals, rows = [F.count(F.lit(1)).alias("rows")], []
        for f in df.schema.fields:
            text = isinstance(f.dataType, StringType)
            measure = F.sum(F.length(f.name)) if text else F.sum(F.col(f.name).cast("decimal(28,2)")).cast("decimal(38,2)")
            totals += [F.count(f.name).alias(f"n_{f.name}"), measure.alias(f"sum_{f.name}")]
            rows.append(F.struct(
                F.lit(name).alias("table"), F.lit(f.name).alias("column"), F.col("rows").alias("n_rows"),
                (F.col("rows") - F.col(f"n_{f.name}")).alias("n_null"),
                (F.col(f"sum_{f.name}") if text else F.lit(None)).cast("bigint").alias("n_chars"),
                (F.lit(None) if text else F.col(f"sum_{f.name}")).cast("decimal(38,2)").alias("total")))
        part = df.agg(*totals).select(F.inline(F.array(*rows)))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def extract_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Row and column count of every raw source; fails if one is missing.

    Each count is a separate aggregate over a pruned scan (Parquet answers a
    count from footers), and the twelve one-row results are unioned.
    """
    sources = read_sources(spark, folder, fmt=fmt)
    return row_counts(sources, extra={"n_columns": lambda df: F.lit(len(df.columns)).cast("int")})


def row_counts(
    tables: Mapping[str, DataFrame],
    stage: str | None = None,
    extra: Mapping[str, object] | None = None,
) -> DataFrame:
    """One row per table with its row count, optionally tagged with a stage."""
    parts = []
    for name, df in tables.items():
        cols = []
        if stage is not None:
            cols.append(F.lit(stage).alias("stage"))
        cols += [F.lit(name).alias("table"), F.count(F.lit(1)).alias("n_rows")]
        for col_name, fn in (extra or {}).items():
            cols.append(fn(df).alias(col_name))
        parts.append(df.agg(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.save(path)
