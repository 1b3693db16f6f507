"""The full build of the retail star: sources -> dimensions -> facts -> checks -> publish.

Every build is a run.  Its tables lie under a warehouse folder beside those of
other runs, partitioned by run::

    <root>/<table>/run=<id>/         one table of one run
    <root>/checks/run=<id>/          its check report and status

Dimensions are written first and read back, so facts take their surrogate keys
from the stored dimensions.  Facts are stored partitioned by ``month_key``
(``yyyyMM`` of their date key).  Then the written tables are checked.

Published tables are SQL views of the run that one more view, ``published_run``,
names.  Publishing a run replaces that view alone, so readers go from all tables
of one run to all tables of the next at once.  A build that stops midway leaves
an unpublished run; running it again writes a new one with the same content.

Tables that do not depend on each other are written as concurrent Spark jobs,
so a small table's single task does not leave the rest of the cluster idle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans import dimensions as dims
from starforge.plans import facts
from starforge.plans.quality import OUTPUT_TABLES, dq_suite, enforce, failed_checks
from starforge.sources import io
from starforge.sources.schemas import ALL_SOURCES

Sources = Mapping[str, DataFrame]

DIMENSION_TABLES = tuple(n for n in OUTPUT_TABLES if n.startswith("dim_"))
FACT_TABLES = tuple(n for n in OUTPUT_TABLES if n.startswith("fact_"))
# The date key that places each fact row in a month partition.
FACT_DATE_KEYS = {
    "fact_sales_order": "date_sk",
    "fact_sales_order_item": "date_sk",
    "fact_payment": "date_sk",
    "fact_shipment": "shipped_date_sk",
    "fact_web_session": "date_sk",
    "fact_nps_response": "date_sk",
}
PARTITION_COLUMN = "month_key"
# Table writes of one stage submitted at the same time.
PARALLEL_WRITES = 6


# ------------------------------------------------------------------ helpers

@dataclass(frozen=True)
class Run:
    """One build under a warehouse folder."""

    root: str
    id: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/run={self.id}"


def new_run(root: str) -> Run:
    """A run that nothing has been written to yet."""
    return Run(root, f"r{uuid.uuid4().hex}")


def read_table(spark: SparkSession, run: Run, name: str) -> DataFrame:
    """A table of a run as stored (facts without their storage-only month column)."""
    df = spark.read.parquet(run.path(name))
    return df.drop(PARTITION_COLUMN) if name in FACT_DATE_KEYS else df


def read_star(spark: SparkSession, run: Run, names: Iterable[str] = OUTPUT_TABLES) -> dict[str, DataFrame]:
    """Tables of a run, all by default."""
    return {n: read_table(spark, run, n) for n in names}


def read_fact_period(spark: SparkSession, run: Run, name: str, first_date_sk: int, last_date_sk: int) -> DataFrame:
    """Rows of a stored fact whose date key lies in ``[first_date_sk, last_date_sk]``.

    The filter names the month partition column as well as the date key, so
    only the months of the period are listed and read.
    """
    key = F.col(FACT_DATE_KEYS[name])
    months = F.col(PARTITION_COLUMN).between(first_date_sk // 100, last_date_sk // 100)
    df = spark.read.parquet(run.path(name)).where(months & key.between(first_date_sk, last_date_sk))
    return df.drop(PARTITION_COLUMN)


def write_fact(df: DataFrame, path: str, date_key: str) -> None:
    """Store a fact partitioned by month of its date key.

    A ``rebalance`` on the month lets adaptive execution cluster each month
    into a few tasks of the advisory size, splitting a busy month over several
    and merging quiet ones, so files stay few and even.  Unlike a range
    repartition it needs no sampling pass, which would evaluate the fact's
    joins twice.
    """
    month = (F.col(date_key) / 100).cast("int")
    staged = df.withColumn(PARTITION_COLUMN, month).hint("rebalance", PARTITION_COLUMN)
    io.write_table(staged, path, partition_by=(PARTITION_COLUMN,))


def run_writes(writes: Mapping[str, Callable[[dict[str, Future]], None]], parallelism: int) -> None:
    """Run table writes as concurrent Spark jobs and wait for all of them.

    Each write gets the futures of the writes submitted before it, so one that
    needs an earlier table can wait for it; writes are submitted in order, so
    waiting only on earlier ones cannot deadlock.  After every write has
    finished, the first failure (in submission order) is raised.
    """
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=max(parallelism, 1), thread_name_prefix="starforge-write") as pool:
        for name, write in writes.items():
            futures[name] = pool.submit(write, dict(futures))
    for future in futures.values():
        future.result()


# ------------------------------------------------------------------ stages

def build_dimensions(spark: SparkSession, src: Sources, run: Run, parallelism: int = PARALLEL_WRITES) -> DataFrame:
    """Write the dimensions into ``run`` and return their row counts; ``dim_store`` only if ``src`` has the stores.

    Addresses take the province key from the stored province dimension, and
    stores from the stored addresses, so these writes wait for them; the other
    dimensions are written concurrently.
    """
    def plain(name: str) -> Callable[[dict[str, Future]], None]:
        def write(_: dict[str, Future]) -> None:
            io.write_table(dims.dimension_builders()[name](src), run.path(name))
        return write

    def after(name: str, needed: str, build: Callable[[Sources, DataFrame], DataFrame]) -> Callable[[dict[str, Future]], None]:
        def write(earlier: dict[str, Future]) -> None:
            earlier[needed].result()
            io.write_table(build(src, read_table(spark, run, needed)), run.path(name))
        return write

    dependent = {"dim_address": after("dim_address", "dim_province", dims.dim_address)}
    if "store" in src:
        dependent["dim_store"] = after("dim_store", "dim_address", dims.dim_store)
    writes = {name: plain(name) for name in dims.dimension_builders() if name not in dependent} | dependent
    run_writes(writes, parallelism)
    return io.row_counts(read_star(spark, run, [n for n in DIMENSION_TABLES if n in writes]))


def build_facts(spark: SparkSession, src: Sources, run: Run, parallelism: int = PARALLEL_WRITES) -> DataFrame:
    """Write the six facts into ``run``, concurrently, from the sources and the dimensions stored there."""
    stored = read_star(spark, run, dims.dimension_builders())

    def fact(name: str) -> Callable[[dict[str, Future]], None]:
        def write(_: dict[str, Future]) -> None:
            write_fact(facts.fact_builders()[name](src, stored), run.path(name), FACT_DATE_KEYS[name])
        return write

    run_writes({name: fact(name) for name in FACT_TABLES}, parallelism)
    return io.row_counts(read_star(spark, run, FACT_TABLES))


def check_run(spark: SparkSession, run: Run, accepted_failures: Collection[str] = ()) -> DataFrame:
    """Check the written tables of a run, and store the report and the run's status with it.

    The status is ``passed``, ``accepted`` if only checks named in
    ``accepted_failures`` failed, or ``failed``.
    """
    report = dq_suite(read_star(spark, run))
    failed = ~F.col("passed")
    accepted = failed & F.col("check").isin(*accepted_failures)
    worst = F.max(F.when(accepted, 1).when(failed, 2).otherwise(0)).over(Window.partitionBy(F.lit(0)))  # a row per check
    status = F.element_at(F.lit(["passed", "accepted", "failed"]), worst + 1)
    io.write_table(report.withColumn("status", status), run.path("checks"))
    return checks(spark, run)


def checks(spark: SparkSession, run: Run) -> DataFrame:
    """The stored check report of a finished run."""
    return spark.read.parquet(run.path("checks")).select("check", "table", "observed", "passed")


def run_status(spark: SparkSession, run: Run) -> str:
    """``passed``, ``accepted`` or ``failed``."""
    return spark.read.parquet(run.path("checks")).first()["status"]


def written_counts(spark: SparkSession, run: Run) -> DataFrame:
    """One row per table of a finished run with its row count, from its check report."""
    return checks(spark, run).where("check = 'not_empty'").select("table", F.col("observed").alias("n_rows"))


def build_warehouse(spark: SparkSession, source_folder: str, root: str, accepted_failures: Collection[str] = (),
                    database: str | None = None, strict: bool = False, fmt: str = "parquet",
                    parallelism: int = PARALLEL_WRITES) -> Run:
    """Full refresh: read every source, write dimensions and facts to a new run, check it, publish it.

    The run is published in ``database``, if one is given, when no check fails
    but those in ``accepted_failures``.  With ``strict`` any other failure
    raises after the report is stored, which ends a scheduled build with an error.
    """
    src = io.read_sources(spark, source_folder, ALL_SOURCES, fmt)
    run = new_run(root)
    build_dimensions(spark, src, run, parallelism)
    build_facts(spark, src, run, parallelism)
    report = check_run(spark, run, accepted_failures)
    if strict:
        enforce(report, accepted_failures)
    if database and not failed_checks(report, accepted_failures):
        publish(spark, run, database, accepted_failures)
    return run


def row_count_audit(spark: SparkSession, source_folder: str, run: Run) -> DataFrame:
    """Rows of every source, and of every table that a finished run has written."""
    read = io.row_counts(io.read_sources(spark, source_folder, ALL_SOURCES), stage="read")
    return read.unionByName(written_counts(spark, run).select(F.lit("write").alias("stage"), "table", "n_rows"))


def publish(spark: SparkSession, run: Run, database: str, accepted_failures: Collection[str] = ()) -> None:
    """Make a finished run the one that SQL queries on ``database`` see; a failed run is refused.

    The tables are views.  They are created with the first run of a warehouse
    folder; later runs replace only ``published_run``.  Facts keep their month
    column, which prunes partitions.
    """
    enforce(checks(spark, run), accepted_failures)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    switch = f"CREATE OR REPLACE VIEW `{database}`.published_run AS SELECT '{run.id}' AS run"
    if not spark.catalog.tableExists(f"`{database}`.published_run"):
        spark.sql(switch)
    root = run.root.rstrip("/")
    for name in OUTPUT_TABLES:
        view = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(view) and spark.sql(f"SHOW TBLPROPERTIES {view} ('folder')").first()["value"] == root:
            continue
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(run.path(name)).columns)
        spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('folder' = '{root}') AS "
                  f"SELECT {columns} FROM parquet.`{root}/{name}` WHERE run = (SELECT run FROM `{database}`.published_run)")
    spark.sql(switch)


def published_counts(spark: SparkSession, database: str) -> DataFrame:
    """Row counts of the published tables, through SQL."""
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS table, count(*) AS n_rows FROM `{database}`.`{n}`" for n in OUTPUT_TABLES))
