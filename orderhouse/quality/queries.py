"""Predefined validation, constraint and profiling queries over a snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.cells import parse_date
from orderhouse.functions.orders import is_complete
from orderhouse.plans.warehouse import Warehouse
from orderhouse.quality import increments, profiles, reconcile, tables
from orderhouse.quality.rows import STANDARD_RULES, check_custom_rules
from orderhouse.quality.rules import Rule, Verdict, count_failures
from orderhouse.runtime import run_concurrently
from orderhouse.schemas import FEED_SCHEMA, ORDER_COLUMNS
from orderhouse.sources.snapshot import read_table

logger = logging.getLogger(__name__)


def validate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per delivery and column."""
    return profiles.count_type_errors(_read_feed(spark, data_dir))


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that pass row-level validation, with typed columns."""
    return STANDARD_RULES.screen(_read_feed(spark, data_dir)).valid.select(
        "line_id", *ORDER_COLUMNS
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows with their raw values, and return each row's first error."""
    rejected_df = STANDARD_RULES.screen(_read_feed(spark, data_dir)).rejected
    stored_df = Warehouse.scratch(spark).publish("rejected_rows", rejected_df)
    logger.info("Rejected %d rows", stored_df.count())
    return stored_df.select(
        "line_id",
        "order_id",
        "error_column",
        "error_kind",
        "error_value",
        "error_count",
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deliveries at row and increment level, store failures, and return accepted rows."""
    warehouse = Warehouse.scratch(spark)
    result = STANDARD_RULES.screen(_read_feed(spark, data_dir)).stored()
    failures = increments.validate_increments(result.valid, per=["delivery_date"])
    stored_failures, _ = run_concurrently(
        spark,
        lambda: warehouse.publish("increment_failures", failures),
        lambda: warehouse.publish("rejected_rows", result.rejected),
    )
    logger.info(
        "Rejected rows and the failures of refused deliveries are in %s", warehouse.root
    )
    accepted_df = increments.exclude_rejected_increments(
        result.valid, stored_failures, "delivery_date"
    )
    return accepted_df.select(*FEED_SCHEMA.names)


def validate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's business rule failures: malformed IDs, unknown products and future dates."""
    rules = [
        Rule(
            "order_id", "order_id_format", F.col("order_id").rlike(r"\AORD-[0-9]{6,}\z")
        ),
        Rule(
            "customer_id",
            "customer_id_format",
            F.col("customer_id").rlike(r"\AC-[0-9]{4,}\z"),
        ),
        Rule("product_id", "known_product", F.col("in_catalogue")),
        Rule(
            "order_date",
            "not_future",
            parse_date(F.col("order_date")) <= F.col("delivery_date"),
        ),
    ]
    catalogue = read_table(spark, data_dir, "dim_product")
    return check_custom_rules(
        _read_feed(spark, data_dir), rules, catalogue, keep=["line_id"]
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate orders per delivery, distinguishing exact duplicates from conflicts."""
    return increments.summarize_duplicates(
        STANDARD_RULES.screen(_read_feed(spark, data_dir)).valid
    )


def check_storage_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed the staging table's column limits."""
    return increments.find_oversized_values(
        _read_feed(spark, data_dir), keep=["line_id"]
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each null, range and domain check on the export."""
    return count_failures(
        read_table(spark, data_dir, "order_export"), tables.column_rules()
    )


def failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export against all order table rules, and return every failure."""
    failures = tables.validate_table(
        read_table(spark, data_dir, "order_export"),
        table_rules=[increments.repeated_order_ids],
    )
    stored_failures = Warehouse.scratch(spark).publish("failures", failures)
    return _log_validation_result("The order table check", stored_failures)


def product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting variants that would fail a strict product load, and log the result."""
    orders = read_table(spark, data_dir, "staged_orders").filter(is_complete())
    return _log_validation_result(
        "The strict product check", tables.find_conflicting_products(orders)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the facts whose customer, product or date is missing from its dimension."""
    names = "fact_orders", "dim_customer", "dim_product", "dim_date"
    return tables.find_orphaned_facts(
        *(read_table(spark, data_dir, name) for name in names)
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether ``order_id`` is a valid primary key for the export and the staging table."""
    export_profile, staging_profile = (
        tables.profile_key(read_table(spark, data_dir, name), "order_id").select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("order_export", "staged_orders")
    )
    return export_profile.unionByName(staging_profile)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the export, and flag the orders that still conflict."""
    return tables.deduplicate_and_flag_conflicts(
        read_table(spark, data_dir, "order_export")
    )


def reconcile_staging_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every order that differs between staging and the fact table."""
    return reconcile.reconcile_staging_with_facts(
        read_table(spark, data_dir, "staged_orders"),
        read_table(spark, data_dir, "fact_orders"),
    )


def reconcile_file_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export's orders with the fact table by month."""
    return reconcile.reconcile_file_with_facts(
        read_table(spark, data_dir, "order_export"),
        read_table(spark, data_dir, "fact_orders"),
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and count future-dated orders per delivery."""
    return profiles.profile_arrival_lag(_read_feed(spark, data_dir))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per delivery, including its approximate distinct count."""
    return profiles.profile_columns(_read_feed(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers account for at least 1% of the feed."""
    return profiles.find_heavy_hitter_customers(_read_feed(spark, data_dir), share=0.01)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def _log_validation_result(subject: str, failures: DataFrame) -> DataFrame:
    result = Verdict.of(subject, failures)
    logger.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return result.failures
