"""Test streaming jobs with late-arriving data, crashes and replayed micro-batches."""

import os

import pytest

from orderhouse.catalog import QUERIES
from orderhouse.schemas import CHANGE_SCHEMA, FEED_SCHEMA, ORDER_COLUMNS
from orderhouse.sources.tables import StoredTable
from orderhouse.streaming import changes, deliveries, settlement
from tests.orders import (
    timestamp_at,
    change,
    make_df,
    march_date,
    make_order,
    to_raw_order,
    collect_rows,
    corrupt_file,
    collect_values,
    write_delivery,
)

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("streaming_")]


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Append rows to a job's input directory and run the job until they are processed."""
    input_dir = str(tmp_path / "inbox")

    def append_and_run(job, *rows, schema=CHANGE_SCHEMA):
        make_df(spark, list(rows), schema).write.mode("append").parquet(input_dir)
        query = job(spark.readStream.schema(schema).parquet(input_dir), warehouse)
        query.awaitTermination()
        return query.recentProgress

    return append_and_run


def test_resumed_load_reads_only_new_deliveries_and_accepts_late_rows(
    spark, warehouse, tmp_path
):
    def add_delivery(day, *orders, columns=ORDER_COLUMNS):
        file = tmp_path / f"inbox/delivery_date={march_date(day)}/orders [1].csv"
        return write_delivery(file, orders, columns)

    def run_load():
        """Run the streaming load and return the number of files processed."""
        stream_df = deliveries.read_deliveries(spark, str(tmp_path / "inbox"))
        query = deliveries.load_delivery_stream(stream_df, warehouse)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    add_delivery(20, make_order(1, status="pending"), make_order(2, quantity=0))
    assert run_load() == 1
    add_delivery(21, make_order(1, 3), make_order(3, 1))
    add_delivery(22, make_order(1, status="cancelled"), make_order(4), make_order(4))
    assert run_load() == 2
    assert run_load() == 0

    assert collect_rows(warehouse.facts.read(), "order_id", "order_date", "status") == [
        ("ORD-000001", march_date(3), "completed"),
        ("ORD-000003", march_date(1), "completed"),
    ]
    rejected_deliveries_df = warehouse.table(deliveries.REJECTED_DELIVERIES).read()
    assert collect_values(rejected_deliveries_df, "delivery_date") == [march_date(22)]
    assert collect_values(warehouse.read(deliveries.STREAM_REJECTS), "order_id") == [
        "ORD-000002"
    ]

    add_delivery(23, make_order(5), columns=ORDER_COLUMNS[::-1])
    corrupt_file(
        add_delivery(24, make_order(6), make_order(7), make_order(8)),
        "ORD-000007",
        '"ORD-000007',
    )
    add_delivery(25, make_order(9), columns=ORDER_COLUMNS[1:])
    corrupt_file(
        add_delivery(26, make_order(10), make_order(11), make_order(12)),
        "\r\nORD-000012",
        ",ORD-000012",
    )
    assert run_load() == 4
    assert collect_values(warehouse.facts.read(), "order_id")[2:] == [
        "ORD-000005",
        "ORD-000010",
    ]
    rejected_deliveries_df = warehouse.table(deliveries.REJECTED_DELIVERIES).read()
    assert collect_rows(rejected_deliveries_df, "delivery_date", "check_name")[1:] == [
        (march_date(24), "bad_quoting"),
        (march_date(25), "bad_header"),
    ]
    rejected_rows_df = warehouse.read(deliveries.STREAM_REJECTS)
    assert collect_values(rejected_rows_df, "error_kind") == [
        "not_positive",
        "too_many_fields",
    ]


def test_long_running_load_starts_on_empty_dir_and_ingests_old_files(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = deliveries.read_deliveries(spark, str(input_dir))
    query = deliveries.load_delivery_stream(
        stream_df, warehouse, every="100 milliseconds"
    )
    try:
        for day, modified_at in [
            (20, timestamp_at(0)),
            (21, timestamp_at(-60 * 24 * 90)),
        ]:
            partition_dir = tmp_path / f"delivery_date={march_date(day)}"
            file = write_delivery(
                partition_dir / "orders.csv",
                [make_order(day), make_order(day, quantity=0)],
            )
            os.utime(file, (modified_at.timestamp(),) * 2)
            partition_dir.rename(input_dir / partition_dir.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(warehouse.facts.read(), "order_id") == [
        "ORD-000020",
        "ORD-000021",
    ]
    rejected_rows_df = warehouse.read(deliveries.STREAM_REJECTS)
    assert collect_values(rejected_rows_df, "delivery_date") == [
        march_date(20),
        march_date(21),
    ]


def test_quarantine_stores_valid_rows_typed_and_rejected_rows_raw(send, warehouse):
    for line_id, quantity in enumerate(["2.0", "two"]):
        record = {
            "line_id": line_id,
            "delivery_date": march_date(20),
            **to_raw_order(make_order(quantity=quantity)),
        }
        send(deliveries.quarantine_rows, record, schema=FEED_SCHEMA)
    assert collect_rows(
        warehouse.read(deliveries.VALID_ROWS), "line_id", "quantity"
    ) == [(0, 2)]
    quarantined_df = warehouse.read(deliveries.QUARANTINED_ROWS)
    assert collect_rows(quarantined_df, "quantity", "outcome") == [("two", "quantity")]


def test_stale_and_invalid_changes_do_not_overwrite_current_order(send, warehouse):
    send(changes.keep_current_orders, change(5, 10, quantity=5))
    send(
        changes.keep_current_orders,
        change(6, 9),
        change(4, 10),
        change(7, 11, quantity=0),
    )
    assert collect_values(
        warehouse.table(changes.CURRENT_ORDERS).read(), "quantity"
    ) == [5]


def test_status_totals_are_up_to_date_after_each_trigger(send, warehouse):
    totals_table = warehouse.table(changes.STATUS_TOTALS)
    send(changes.total_statuses, change(2, 10, status="pending"))
    assert collect_rows(totals_table.read()) == [("pending", 1, 1000)]
    send(
        changes.total_statuses,
        change(3, 20, status=None, quantity=None),
        change(4, 0, number=2),
    )
    assert collect_rows(totals_table.read()) == [("completed", 1, 1000), (None, 1, 0)]
    send(changes.total_statuses, change(1, 0, status="cancelled"))
    assert collect_rows(totals_table.read()) == [("completed", 1, 1000), (None, 1, 0)]


def test_late_pending_change_selects_earlier_settlement(send, warehouse):
    def read_settled_statuses():
        return collect_values(
            warehouse.table(settlement.SETTLEMENTS).read(), "settled_status"
        )

    send(settlement.track_settlements, change(2, 10, status="cancelled"))
    assert read_settled_statuses() == []
    send(settlement.track_settlements, change(3, 20, status="pending"))
    assert read_settled_statuses() == [None]
    send(settlement.track_settlements, change(4, 30, status="completed"))
    assert read_settled_statuses() == ["completed"]
    send(settlement.track_settlements, change(1, 10, status="pending"))
    assert read_settled_statuses() == ["cancelled"]


@pytest.mark.parametrize(
    "job",
    [
        changes.total_statuses,
        changes.count_hourly_changes,
        settlement.track_settlements,
    ],
)
def test_rows_processed_per_trigger_stay_constant_as_history_grows_tenfold(
    send, monkeypatch, job
):
    read_counts, original_read = [], StoredTable.read

    def count_and_read(table, **options):
        read_counts.append(original_read(table, **options).count())
        return original_read(table, **options)

    def measure_single_change(history_ids):
        send(job, *(change(n, 0, number=n, status="pending") for n in history_ids))
        read_counts.clear()
        (progress,) = send(
            job, change(-history_ids.stop, 1, history_ids.start, status="pending")
        )
        return (
            progress.numInputRows,
            progress.stateOperators[0].numRowsUpdated,
            sum(read_counts),
        )

    monkeypatch.setattr(StoredTable, "read", count_and_read)
    baseline_metrics = measure_single_change(range(20))
    scaled_metrics = measure_single_change(range(20, 200))
    assert baseline_metrics == scaled_metrics <= (1, 1, 1)
