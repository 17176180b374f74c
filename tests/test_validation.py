"""Test cell parsing and both validation layers. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderhouse.functions.cells import parse_date, parse_integer
from orderhouse.quality.increments import validate_increments
from orderhouse.quality.rows import STANDARD_RULES, RowRules
from orderhouse.quality.rules import Refused, Rule, Verdict
from orderhouse.quality.tables import require_schema, validate_table
from orderhouse.schemas import RAW_ORDER_SCHEMA, TEXT, schema_of
from tests.orders import make_df, make_order, to_raw_order, collect_rows, collect_values


def parse_values(spark, parser, raw_values):
    raw_df = make_df(
        spark, [{"cell": value} for value in raw_values], schema_of(cell=TEXT)
    )
    return dict(raw_df.select("cell", parser(F.col("cell"))).collect())


def screen(spark, orders, rules=STANDARD_RULES):
    return rules.screen(
        make_df(spark, [to_raw_order(row) for row in orders], RAW_ORDER_SCHEMA)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "2": 2,
        "2.0": 2,
        " +3 ": 3,
        "007": 7,
        "-0": 0,
        "-2147483648": -(2**31),
    }
    invalid_values = [
        None,
        "",
        " ",
        "1.5",
        "2.00",
        "2.",
        "1e3",
        "5,460",
        "３",
        "2\n",
        "2147483648",
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_values)}
    assert parse_values(spark, parse_integer, expected) == expected


def test_parse_date(spark):
    invalid_values = [
        None,
        "2023-02-29",
        "2024-3-7",
        "2024",
        "2024/03/07",
        "2024-03-07 ",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_values)}
    assert parse_values(spark, parse_date, expected) == expected


def test_rejected_rows_keep_raw_values_and_report_first_error(spark):
    result = screen(
        spark,
        [
            make_order(1),
            make_order(2, quantity=0),
            make_order(3, quantity="two", status="unknown"),
            make_order(4, customer_name="", product_id="P999", unit_price=-1),
            make_order(5, order_date="2024-02-30"),
            make_order(6, status=None),
            make_order(7, status="Completed"),
            make_order(8, customer_name="NA", quantity="2.0"),
        ],
    )
    assert collect_rows(result.valid, "order_id", "quantity") == [
        ("ORD-000001", 2),
        ("ORD-000008", 2),
    ]
    columns = (
        "order_id",
        "quantity",
        "error_column",
        "error_kind",
        "error_value",
        "error_count",
    )
    assert collect_rows(result.rejected, *columns) == [
        ("ORD-000002", "0", "quantity", "not_positive", "0", 1),
        ("ORD-000003", "two", "quantity", "unreadable", "two", 2),
        ("ORD-000004", "2", "customer_name", "missing", "", 3),
        ("ORD-000005", "2", "order_date", "unreadable", "2024-02-30", 1),
        ("ORD-000006", "2", "status", "missing", None, 1),
        ("ORD-000007", "2", "status", "not_allowed", "Completed", 1),
    ]


def test_row_rules_support_custom_product_ids_and_rules_on_typed_values(spark):
    rules = RowRules(
        ["P001", "P006"], extra=[Rule("quantity", "bulk", F.col("quantity") < 100)]
    )
    result = screen(
        spark,
        [make_order(1, product_id="P006"), make_order(2, quantity="100.0")],
        rules,
    )
    assert collect_values(result.valid, "order_id") == ["ORD-000001"]
    assert collect_rows(result.rejected, "error_kind", "error_value") == [
        ("bulk", "100.0")
    ]


def test_increment_validation_checks_only_valid_rows_and_counts_code_points(spark):
    passing_orders = [
        make_order(1),
        make_order(1, quantity=0),
        make_order(2, customer_name="𠮷" * 100),
    ]
    assert validate_increments(screen(spark, passing_orders).valid).isEmpty()

    failing_orders = [
        make_order(1),
        make_order(1),
        make_order(2, customer_id="C-000000001", product_name="x" * 101),
    ]
    failures_df = validate_increments(screen(spark, failing_orders).valid)
    assert collect_rows(failures_df, "column_name", "check_name") == [
        ("customer_id", "too_long"),
        ("order_id", "unique"),
        ("product_name", "too_long"),
    ]


def test_schema_validation_reports_all_mismatched_columns(spark):
    orders_df = make_df(spark, [make_order()])
    require_schema(orders_df.withColumn("memo", F.lit("")))
    with pytest.raises(
        Refused, match="quantity must be int but is string; status .* absent"
    ):
        validate_table(orders_df.drop("status").withColumn("quantity", F.lit("2")))


def test_validate_table_supports_custom_rules(spark):
    def check_one_name_per_customer(df):
        name_counts_df = df.groupBy("customer_id").agg(
            F.count_distinct("customer_name").alias("names")
        )
        return name_counts_df.filter("names > 1").select(
            F.lit(None).cast(TEXT).alias("order_id"),
            F.lit("customer_name").alias("column_name"),
            F.lit("one_name").alias("check_name"),
            F.col("customer_id").alias("failure_case"),
        )

    orders_df = make_df(spark, [make_order(1), make_order(2, customer_name="Other")])
    failures_df = validate_table(orders_df, table_rules=[check_one_name_per_customer])
    assert collect_rows(failures_df) == [(None, "customer_name", "one_name", "C-0001")]


def test_verdict_reports_total_failure_count_and_limited_sample(spark):
    Verdict.of("The check", validate_table(make_df(spark, [make_order()]))).require()

    failures_df = validate_table(
        make_df(spark, [make_order(n, quantity=0) for n in range(30)])
    )
    with pytest.raises(Refused, match="The check failed in 30 cases") as exc_info:
        Verdict.of("The check", failures_df).require()
    assert len(str(exc_info.value).splitlines()) == 11
