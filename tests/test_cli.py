"""End-to-end tests for the CLI."""

import json
from dataclasses import replace

from orderhouse.cli import main
from orderhouse.schemas import CHANGE_SCHEMA, FACT_ORDERS, STAGED_ORDERS
from tests.orders import change, make_df, make_order, collect_rows, write_delivery


def test_generate_load_and_report(spark, tmp_path, capsys):
    feed = str(tmp_path / "feed")
    warehouse = str(tmp_path / "warehouse")
    star_output = str(tmp_path / "star")
    files_output = str(tmp_path / "files")

    assert main(["generate", feed, "--rows", "500"]) == 0
    assert main(["load", warehouse, feed]) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["outcome"], report["new_rows"]) == ("loaded", 500)

    assert main(["report", warehouse, "statuses", "--output", star_output]) == 0
    assert main(["report-files", feed, "statuses", "--output", files_output]) == 0
    assert collect_rows(spark.read.parquet(star_output)) == collect_rows(
        spark.read.parquet(files_output)
    )

    assert main(["watermark", warehouse]) == 0
    assert main(["watermark", warehouse, "--set", "2024-06-01"]) == 0
    assert capsys.readouterr().out.split() == [report["watermark"], "2024-06-01"]


def test_rejected_delivery_exits_with_status_one(spark, tmp_path, capsys):
    location = write_delivery(tmp_path / "orders.csv", [make_order(1), make_order(1)])
    assert main(["load", str(tmp_path / "warehouse"), location]) == 1
    assert json.loads(capsys.readouterr().out)["failures"] == 1


def test_load_changes_stops_at_until_timestamp(spark, warehouse, tmp_path, capsys):
    log_path = str(tmp_path / "log")
    make_df(
        spark, [change(1, 0), change(2, 90, number=2)], CHANGE_SCHEMA
    ).write.parquet(log_path)
    assert (
        main(["load-changes", warehouse.root, log_path, "--until", "2024-03-01T01:00"])
        == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["new_rows"], report["skipped_rows"]) == (1, 0)


def test_sql_and_catalog_queries_print_results(spark, tmp_path, data_root, capsys):
    location = write_delivery(tmp_path / "orders.csv", [make_order(1), make_order(2)])
    assert (
        main(["sql", location, "SELECT sum(quantity * unit_price) AS yen FROM {files}"])
        == 0
    )
    assert "|2000|" in capsys.readouterr().out
    assert main(["query", f"{data_root}/sf0.001", "status_summary"]) == 0
    assert "|completed|" in capsys.readouterr().out
