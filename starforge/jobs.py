"""Runnable jobs: each takes a SparkSession and the folder holding the raw sources.

Every job reads only the sources it needs, with their declared schemas, and
returns a DataFrame.  Queries are lazy.  Builds, merges and streams write their
tables first, and jobs that number, rank or group whole tables keep
intermediate results in the checkpoint folder.  These are the entry points a
scheduler or notebook calls; the building blocks live in ``starforge.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import dimensions as dims
from starforge.plans import extensions as ext
from starforge.plans import facts
from starforge.plans import metrics
from starforge.sources import io

ORDER_SOURCES = ("sales_order", "sales_order_item")
CHANNEL = ("sales_channel",)
GEO = ("address", "province")


def _src(spark: SparkSession, folder: str, *names: str):
    return io.read_sources(spark, folder, names)


def _prepare(spark: SparkSession) -> None:
    # keys are numbered through a reliable checkpoint
    from starforge.operators.keys import checkpoint_dir

    checkpoint_dir(spark)


# ----------------------------------------------------------------- sources

def extract_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of each of the twelve raw sources; a missing one fails the job."""
    return io.extract_sources(spark, folder)


# -------------------------------------------------------------- dimensions

def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day between the first and last valid event date."""
    return dims.dim_calendar(_src(spark, folder, *dims.EVENT_DATE_COLUMNS))


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channels with a gapless key in code order."""
    _prepare(spark)
    return dims.dim_channel(_src(spark, folder, *CHANNEL))


def dim_province(spark: SparkSession, folder: str) -> DataFrame:
    """Provinces with a gapless key in name order."""
    _prepare(spark)
    return dims.dim_province(_src(spark, folder, "province"))


def dim_address(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with their province key."""
    _prepare(spark)
    return dims.dim_address(_src(spark, folder, *GEO))


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with the province key of their address."""
    _prepare(spark)
    return dims.dim_store(_src(spark, folder, *GEO, "store"))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their direct category name and a gapless key in sku order."""
    _prepare(spark)
    return dims.dim_product(_src(spark, folder, "product", "product_category"))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper row with a gapless key in id order and creation time in UTC."""
    _prepare(spark)
    return dims.dim_customer(_src(spark, folder, "shopper"))


# ------------------------------------------------------------------- facts

def fact_sales_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order header fact."""
    _prepare(spark)
    return facts.fact_sales_order(_src(spark, folder, "sales_order", "shopper", *CHANNEL, *GEO))


def fact_sales_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Order line fact."""
    _prepare(spark)
    return facts.fact_sales_order_item(_src(spark, folder, *ORDER_SOURCES, "product", "product_category", *CHANNEL, *GEO))


def fact_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Payment fact."""
    return facts.fact_payment(_src(spark, folder, "payment"))


def fact_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment fact."""
    _prepare(spark)
    return facts.fact_shipment(_src(spark, folder, "shipment", "sales_order", *GEO))


def fact_web_session(spark: SparkSession, folder: str) -> DataFrame:
    """Web session fact."""
    _prepare(spark)
    return facts.fact_web_session(_src(spark, folder, "web_session", *CHANNEL))


def fact_nps_response(spark: SparkSession, folder: str) -> DataFrame:
    """Survey fact with NPS flags."""
    _prepare(spark)
    return facts.fact_nps_response(_src(spark, folder, "nps_response", *CHANNEL))


# -------------------------------------------------------------- extensions

def calendar_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar with ISO week, weekday and weekend attributes."""
    return ext.calendar_extended(_src(spark, folder, *dims.EVENT_DATE_COLUMNS))


def province_region(spark: SparkSession, folder: str) -> DataFrame:
    """Province dimension with its region."""
    _prepare(spark)
    return ext.province_region(_src(spark, folder, "province"))


def product_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with its brand."""
    _prepare(spark)
    return ext.product_brand(_src(spark, folder, "product", "product_category"))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with code, full name, main address and province key."""
    _prepare(spark)
    return ext.customer_profile(_src(spark, folder, "shopper", *GEO))


def key_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Source customer id to one surrogate key."""
    _prepare(spark)
    return ext.key_crosswalk(_src(spark, folder, "shopper"))


def sales_line_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with order attributes and gross amount."""
    _prepare(spark)
    return ext.sales_line_detail(_src(spark, folder, *ORDER_SOURCES, "product", "product_category", *CHANNEL, *GEO))


def shipment_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments with order customer, store and cost."""
    _prepare(spark)
    return ext.shipment_detail(_src(spark, folder, "shipment", "sales_order", *GEO))


def session_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Identified sessions with duration."""
    _prepare(spark)
    return ext.session_detail(_src(spark, folder, "web_session", *CHANNEL))


def nps_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Survey responses with one NPS label."""
    return ext.nps_classification(_src(spark, folder, "nps_response"))


def payment_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with the paying customer."""
    return ext.payment_detail(_src(spark, folder, "payment", "sales_order"))


def order_payment_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Approved total and balance per order."""
    return ext.order_payment_balance(_src(spark, folder, "payment", "sales_order"))


# -------------------------------------------------------------------- KPIs

def kpi_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross sales and units of orders that count as sales."""
    return metrics.kpi_total_sales(_src(spark, folder, *ORDER_SOURCES))


def kpi_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with an order that counts as sales."""
    return metrics.kpi_active_customers(_src(spark, folder, "sales_order"))


def kpi_average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Average net sales per counting order with lines."""
    return metrics.kpi_average_ticket(_src(spark, folder, *ORDER_SOURCES))


def kpi_approved_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Number and amount of approved payments."""
    return metrics.kpi_approved_payments(_src(spark, folder, "payment"))


def kpi_shipping_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Total shipment cost."""
    return metrics.kpi_shipping_cost(_src(spark, folder, "shipment"))


def kpi_nps(spark: SparkSession, folder: str) -> DataFrame:
    """Net Promoter Score."""
    return metrics.kpi_nps(_src(spark, folder, "nps_response"))


def kpi_average_session_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean identified session duration."""
    return metrics.kpi_average_session_duration(_src(spark, folder, "web_session"))


# ------------------------------------------------------------------- views

def sales_by_province_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, units and orders by shipping province and channel."""
    return metrics.sales_by_province_channel(_src(spark, folder, *ORDER_SOURCES, *CHANNEL, *GEO))


def monthly_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top products by net sales per month."""
    return metrics.monthly_product_ranking(_src(spark, folder, *ORDER_SOURCES, "product"))


def ticket_and_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume and ticket with month-over-month change."""
    return metrics.ticket_and_volume_trend(_src(spark, folder, *ORDER_SOURCES))


def shipping_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments, lead time and cost by region and province with subtotals."""
    return metrics.shipping_by_zone(_src(spark, folder, "shipment", "sales_order", *GEO))


def online_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, users and duration by day, channel, source and device."""
    _prepare(spark)
    return metrics.online_activity(_src(spark, folder, "web_session", *CHANNEL))


def nps_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """NPS class counts and shares per channel."""
    return metrics.nps_distribution(_src(spark, folder, "nps_response", *CHANNEL))


def payments_by_method_status(spark: SparkSession, folder: str) -> DataFrame:
    """Payment count and amount by method and status."""
    return metrics.payments_by_method_status(_src(spark, folder, "payment"))


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The seven KPIs per month."""
    return metrics.kpi_scorecard(
        _src(spark, folder, *ORDER_SOURCES, "payment", "shipment", "web_session", "nps_response")
    )


# ----------------------------------------------------------------- quality

def dq_expected_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and undeclared columns of each source (reads the stored schemas as they are)."""
    from starforge.plans import quality
    from starforge.sources.schemas import SOURCE_NAMES

    stored = {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in SOURCE_NAMES}
    return quality.dq_expected_columns(spark, stored)


def dq_types(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp text values that are not valid ISO 8601 date-times."""
    from starforge.plans import quality
    from starforge.sources.schemas import TIMESTAMP_COLUMNS

    return quality.dq_types(_src(spark, folder, *TIMESTAMP_COLUMNS))


def dq_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated first-column keys per source and whether the repeats are copies."""
    from starforge.plans import quality

    return quality.dq_unique_key(_src(spark, folder, *quality.UNIQUE_KEY_TABLES))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of critical columns."""
    from starforge.plans import quality

    return quality.dq_not_null(_src(spark, folder, *quality.NOT_NULL_TABLES))


def dq_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan foreign keys per relation."""
    from starforge.plans import quality

    return quality.dq_referential_integrity(io.read_sources(spark, folder))


def dq_value_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Controlled range checks."""
    from starforge.plans import quality

    return quality.dq_value_domain(_src(spark, folder, "nps_response", "sales_order_item", "payment", "shipment"))


def validate_sources(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Validation report of the sources.

    Rows with bad timestamps or scores are written to the table ``quarantine``,
    by default a new run of ``quarantine`` in the warehouse folder.
    """
    from starforge.plans import quality, warehouse

    src = _src(spark, folder, *quality.VALIDATION_DUPLICATE_TABLES)
    io.write_table(quality.quarantine_rows(src), quarantine or warehouse.new_run(warehouse_root(spark)).path("quarantine"))
    return quality.validate_sources(src)


# ------------------------------------------------------------------- build

#: Some survey responses have no score, so they have none of the three flags.
ACCEPTED_FAILURES = ("flags_exclusive",)
DATABASE = "starforge"


def warehouse_root(spark: SparkSession) -> str:
    """Where builds write: ``starforge.warehouse.dir``, by default a folder in the session's SQL warehouse.

    In local mode the default lies under the checkpoint folder instead, so that trial runs leave no warehouse behind.
    So it does on a cluster with no SQL warehouse set: Spark's own default is a folder where the driver was started,
    and each executor would write to its own disk.
    """
    from starforge.operators.keys import checkpoint_dir

    configured = spark.conf.get("starforge.warehouse.dir", None)
    if configured:
        return configured
    sc, shared = spark.sparkContext, spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    unset = f"file:{sc._jvm.java.lang.System.getProperty('user.dir').rstrip('/')}/spark-warehouse"
    if sc.master.startswith("local") or shared == unset:
        shared = checkpoint_dir(spark).rstrip("/")
    return f"{shared}/starforge-warehouse"


def _build(spark: SparkSession, folder: str, database: str | None = None):
    from starforge.plans import warehouse

    _prepare(spark)
    return warehouse.build_warehouse(spark, folder, warehouse_root(spark), ACCEPTED_FAILURES, database)


def build_dimensions(spark: SparkSession, folder: str, run=None) -> DataFrame:
    """Write the six dimensions of the delivered sources to ``run``, by default a new one; their row counts."""
    from starforge.plans import warehouse

    _prepare(spark)
    return warehouse.build_dimensions(spark, io.read_sources(spark, folder), run or warehouse.new_run(warehouse_root(spark)))


def build_facts(spark: SparkSession, folder: str, run=None) -> DataFrame:
    """Write the six facts from the dimensions stored in ``run``; without one, the dimensions are built first."""
    from starforge.plans import warehouse

    _prepare(spark)
    src = io.read_sources(spark, folder)
    if run is None:
        run = warehouse.new_run(warehouse_root(spark))
        warehouse.build_dimensions(spark, src, run)
    return warehouse.build_facts(spark, src, run)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the star, published if its checks allow; row counts of the thirteen written tables."""
    from starforge.plans import warehouse

    return warehouse.written_counts(spark, _build(spark, folder, DATABASE))


def row_count_audit(spark: SparkSession, folder: str, run=None) -> DataFrame:
    """Rows read per source and written per table in the build ``run``, by default a new one."""
    from starforge.plans import warehouse

    return warehouse.row_count_audit(spark, folder, run or _build(spark, folder))


def dq_suite(spark: SparkSession, folder: str, run=None) -> DataFrame:
    """The check report of the build ``run``, by default a new one."""
    from starforge.plans import warehouse

    return warehouse.checks(spark, run or _build(spark, folder))


def publish_star(spark: SparkSession, folder: str, run=None) -> DataFrame:
    """Publish the build ``run``, by default a new one, for SQL in database ``starforge``; counts through SQL."""
    from starforge.plans import warehouse

    warehouse.publish(spark, run or _build(spark, folder), DATABASE, ACCEPTED_FAILURES)
    return warehouse.published_counts(spark, DATABASE)


# ---------------------------------------------------------------- cleaning

def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names and emails trimmed, single-spaced and case-folded."""
    from starforge.plans import cleaning

    return cleaning.normalized_customers(_src(spark, folder, "shopper"))


def conform_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical spelling of every raw value of the coded columns."""
    from starforge.plans import cleaning

    return cleaning.conform_domain(_src(spark, folder, "shipment", "web_session", "payment", "sales_order"))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order headers."""
    from starforge.plans import cleaning

    return cleaning.coerce_types(_src(spark, folder, "sales_order"))


def fill_missing_province(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's province, from shipping or customer address."""
    from starforge.plans import cleaning

    _prepare(spark)
    return cleaning.fill_missing_province(_src(spark, folder, "sales_order", "shopper", *GEO))


def map_source_to_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's channel from its traffic source (default mapping)."""
    from starforge.plans import cleaning

    _prepare(spark)
    return cleaning.map_source_to_channel(_src(spark, folder, "web_session", *CHANNEL))


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Root, depth and path of each product category."""
    from starforge.plans import cleaning

    return cleaning.category_hierarchy(_src(spark, folder, "product_category"))


def normalize_score(spark: SparkSession, folder: str) -> DataFrame:
    """Survey scores on a 0-10 scale."""
    from starforge.plans import cleaning

    return cleaning.normalize_score(_src(spark, folder, "nps_response"))


# --------------------------------------------------------------- analytics

def active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers with sales per month."""
    from starforge.plans import analytics

    return analytics.active_customers_approx(_src(spark, folder, "sales_order"))


def session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p90 session duration by device."""
    from starforge.plans import analytics

    return analytics.session_duration_quantiles(_src(spark, folder, "web_session"))


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, net sales and first and last purchase per customer."""
    from starforge.plans import analytics

    return analytics.customer_sales_summary(_src(spark, folder, *ORDER_SOURCES))


def sales_by_root_category(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and units by top-level category."""
    from starforge.plans import analytics

    return analytics.sales_by_root_category(_src(spark, folder, *ORDER_SOURCES, "product", "product_category"))


def unpaid_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Sales orders not covered by approved payments."""
    from starforge.plans import analytics

    return analytics.unpaid_sales_orders(_src(spark, folder, "sales_order", "payment"))


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments, deliveries and lead times per carrier."""
    from starforge.plans import analytics

    return analytics.carrier_performance(_src(spark, folder, "shipment"))


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and orders for every calendar day."""
    from starforge.plans import analytics

    return analytics.daily_sales_calendar(
        _src(spark, folder, *ORDER_SOURCES, "payment", "shipment", "web_session", "nps_response")
    )


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of active customers who bought more than once."""
    from starforge.plans import analytics

    return analytics.repeat_purchase_rate(_src(spark, folder, "sales_order"))


def session_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day visit-to-purchase conversion per day."""
    from starforge.plans import analytics

    return analytics.session_order_conversion(_src(spark, folder, "web_session", "sales_order"))


# --------------------------------------------------------------- streaming

def online_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the session stream over what has arrived and return the daily activity table."""
    import uuid

    from starforge.streaming import activity

    root = f"{warehouse_root(spark)}/online_activity/{uuid.uuid4().hex}"
    query = activity.run_online_activity(spark, folder, root, available_now=True)
    query.awaitTermination()
    return activity.read_online_activity(spark, root)


def nps_latest_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the survey responses into a fresh answer table (as a stream) and return it."""
    import uuid

    from starforge.streaming import answers

    root = f"{warehouse_root(spark)}/nps_answers/{uuid.uuid4().hex}"
    query = answers.run_answer_stream(spark, folder, root, available_now=True)
    query.awaitTermination()
    return answers.current_answers(spark, root)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of first purchase and how many customers stay active in later months."""
    from starforge.plans import analytics

    return analytics.customer_cohort_retention(_src(spark, folder, "sales_order"))


def store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and orders of each store, with its name and province."""
    from starforge.plans import analytics

    return analytics.store_sales(_src(spark, folder, *ORDER_SOURCES, *CHANNEL, *GEO, "store"))


# ---------------------------------------------------------------- customers

def sales_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by the traffic source that last brought the customer to the web shop."""
    from starforge.plans import customers

    return customers.sales_attribution(_src(spark, folder, *ORDER_SOURCES, "web_session"))


def satisfaction_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Net Promoter Score by how long the customer's last delivery took."""
    from starforge.plans import customers

    return customers.satisfaction_by_delivery(_src(spark, folder, "nps_response", "shipment", "sales_order"))


def customer_identity(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every customer id, by shared emails and phones."""
    from starforge.plans import customers

    return customers.customer_identity(_src(spark, folder, "shopper"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores of every buying customer."""
    from starforge.plans import customers

    return customers.customer_rfm_scores(_src(spark, folder, *ORDER_SOURCES))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs that orders contain together, with their lift."""
    from starforge.plans import customers

    return customers.products_bought_together(_src(spark, folder, *ORDER_SOURCES))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's way from purchase through payment and shipping to delivery."""
    from starforge.plans import customers

    return customers.order_lifecycle(_src(spark, folder, "sales_order", "payment", "shipment"))


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The seven KPIs by quarter and sales channel, with all subtotals."""
    return metrics.kpi_cube(_src(spark, folder, *CHANNEL, *ORDER_SOURCES, "payment", "shipment", "web_session", "nps_response"))


def kpi_by_province(spark: SparkSession, folder: str, first: str = "2024-11-15", last: str = "2025-02-14") -> DataFrame:
    """The seven KPIs from ``first`` to ``last`` (ISO dates, both included) by the province where the customer lives."""
    from starforge.plans import regional

    src = _src(spark, folder, *ORDER_SOURCES, *GEO, "payment", "shipment", "web_session", "nps_response", "shopper")
    return regional.kpi_by_province(src, (first, last))
