"""Tests for reading and writing CSV. The malformed text is synthetic."""

import csv
import io
import itertools
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from orderhouse.quality.rules import Refused
from orderhouse.schemas import ORDER_COLUMNS, RECORD_SCHEMA
from orderhouse.sources import csv_blocks, csv_files, csv_records
from orderhouse.sources.archive import archive_by_month
from orderhouse.sources.csv_blocks import read_parsed_records, read_records
from tests.orders import (
    make_df,
    march_date,
    make_order,
    physical_plan,
    collect_rows,
    collect_values,
    write_delivery,
)

HEADER = ",".join(ORDER_COLUMNS)
EDGE_CASE_TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in itertools.product('a ",\n\r\\#\0𠮷', repeat=length)
]


def make_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_csv_round_trips_with_minimal_quoting(spark, tmp_path):
    rows = [make_order(order_id=text, status=text) for text in EDGE_CASE_TEXTS]
    rows.append(dict.fromkeys(ORDER_COLUMNS))
    orders = make_df(spark, rows).coalesce(1)
    location = str(tmp_path / "out")
    csv_files.write_csv(orders, location)

    (file,) = tmp_path.glob("out/*.csv")
    records = [HEADER, *(make_csv_record(row.values()) for row in rows)]
    assert file.read_bytes() == "".join(f"{text}\n" for text in records).encode()
    assert collect_rows(csv_files.read_typed_orders(spark, location)) == collect_rows(
        orders
    )
    assert collect_rows(csv_files.read_orders(spark, location)) == collect_rows(orders)


@pytest.mark.parametrize(
    "read",
    [
        csv_files.read_orders,
        csv_files.read_typed_orders,
        partial(csv_files.read_typed_orders, multiline=False),
    ],
)
def test_since_is_exclusive(spark, tmp_path, read):
    location = write_delivery(
        tmp_path / "orders.csv", [make_order(1, 20), make_order(2, 10)]
    )
    counts = [
        read(spark, location, day).count()
        for day in (None, march_date(10), march_date(20))
    ]
    assert counts == [2, 1, 0]


def test_typed_scan_pushes_down_date_filter(spark, tmp_path):
    location = write_delivery(tmp_path / "orders.csv", [make_order()])
    plan = physical_plan(csv_files.read_typed_orders(spark, location, march_date(1)))
    assert "GreaterThan(order_date,2024-03-01)" in plan


def test_swapped_columns_resolve_by_name_but_fail_typed_scan(spark, tmp_path):
    header = "﻿" + HEADER.replace("quantity,unit_price", "unit_price,quantity")
    file = tmp_path / "orders.csv"
    file.write_text(
        f"{header}\n{make_csv_record(make_order().values())}\n", encoding="utf-8"
    )
    assert collect_values(csv_files.read_orders(spark, str(file)), "quantity") == [500]
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_typed_orders(spark, str(file)).collect()


def test_sql_infers_schema_and_binds_parameters(spark, tmp_path):
    orders = [make_order(1, customer_name="O'Ha"), make_order(2)]
    location = write_delivery(tmp_path / "it's here.csv", orders)
    sql = "SELECT quantity, order_date FROM {files} WHERE customer_name = :name"
    assert collect_rows(csv_files.query_files(spark, sql, location, name="O'Ha")) == [
        (2, march_date(15))
    ]


def test_very_long_record_is_parsed_without_truncation(spark):
    name = '"quoted", ' * 50_000
    texts = [
        HEADER,
        make_csv_record(make_order(customer_name=name).values()),
        '"",' * 50_000,
    ]
    rows = [
        {"file_id": 1, "record_no": n, "record_text": t}
        for n, t in enumerate(texts, start=1)
    ]
    parsed_df = csv_records.parse_records(make_df(spark, rows, RECORD_SCHEMA))
    assert collect_values(csv_records.raw_orders(parsed_df), "customer_name") == [name]
    assert collect_values(csv_records.malformed_records(parsed_df), "found_fields") == [
        50_001
    ]


@pytest.mark.parametrize(
    ("block_bytes", "line_end"), [(23, "\n"), (211, "\r\n"), (10**6, "\n")]
)
def test_records_are_independent_of_block_boundaries(
    spark, configure, tmp_path, block_bytes, line_end
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    rng, expected = random.Random(block_bytes), []
    fields = [*EDGE_CASE_TEXTS, *['",\n"', "many\n" * 30, "long" * 30] * 30]
    for file_id in (1, 2):
        texts = [make_csv_record(rng.choices(fields, k=3)) for _ in range(40)]
        texts += ['stray " quote,x', '"text"after,"two\nlines"', ""]
        rng.shuffle(texts)
        texts.append('cut,"off\nhere')
        (tmp_path / f"{file_id}.csv").write_bytes(line_end.join(texts).encode())
        truncated = {
            '"text"after,"two\nlines"': '"text"after,"two',
            'cut,"off\nhere': 'cut,"off',
        }
        expected += [
            (file_id, n, truncated.get(text, text))
            for n, text in enumerate(texts, start=1)
        ]
    assert sorted(collect_rows(read_records(spark, str(tmp_path)))) == expected
    parsed_df = read_parsed_records(
        spark, [str(tmp_path / "1.csv"), str(tmp_path / "2.csv")]
    )
    assert (
        sorted(
            collect_rows(parsed_df, parsed_df.source + 1, "record_no", "record_text")
        )
        == expected
    )


def test_large_file_is_read_by_multiple_tasks(spark, configure, monkeypatch, tmp_path):
    monkeypatch.setattr("orderhouse.sources.csv_blocks._WHOLE_FILE_BYTES", 10_000)
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    partition_counts = []
    scan_blocks = csv_blocks._scan_blocks

    def scan_blocks_spy(lines):
        partition_counts.append(lines.rdd.getNumPartitions())
        return scan_blocks(lines)

    monkeypatch.setattr(csv_blocks, "_scan_blocks", scan_blocks_spy)
    orders = [make_order(n, customer_name="two\nlines") for n in range(1000)]
    write_delivery(tmp_path / "large.csv", orders[1:], columns=ORDER_COLUMNS[::-1])
    write_delivery(tmp_path / "small.csv", orders[:1])
    assert collect_rows(csv_files.read_orders(spark, str(tmp_path))) == collect_rows(
        make_df(spark, orders)
    )
    assert partition_counts == [8]


@pytest.fixture
def as_if_huge(configure, monkeypatch):
    """Return a function that lowers size limits so a few hundred orders need multiple tasks."""

    def lower_limits():
        monkeypatch.setattr("orderhouse.sources.csv_parts._ONE_TASK_BYTES", 10_000)
        monkeypatch.setattr("orderhouse.sources.csv_parts._RECORDS_PER_PART", 100)
        configure("spark.sql.files.maxPartitionBytes", 10_000)

    return lower_limits


def select_all(spark, location):
    return csv_files.query_files(spark, "SELECT * FROM {files}", location)


@pytest.mark.parametrize(
    ("read", "folders"),
    [
        (csv_files.read_typed_orders, ("", "")),
        (csv_files.read_raw_orders, ("day=2024-03-01", "day=2024-03-02")),
        (select_all, ("source=shop", "source=phone")),
    ],
)
def test_splitting_large_trusted_file_preserves_schema_and_rows(
    spark, as_if_huge, tmp_path, read, folders
):
    large_dir, small_dir = (tmp_path / name for name in folders)
    for folder in (large_dir, small_dir):
        folder.mkdir(exist_ok=True)
    orders = [make_order(n, customer_name='"two",\n\nlines') for n in range(450)]
    write_delivery(large_dir / "large.csv", orders)
    write_delivery(small_dir / "small.csv", orders[:1])
    unsplit_df = read(spark, str(tmp_path))
    as_if_huge()
    split_df = read(spark, str(tmp_path))
    assert (split_df.schema, collect_rows(split_df)) == (
        unsplit_df.schema,
        collect_rows(unsplit_df),
    )
    assert (split_df.count(), split_df.rdd.getNumPartitions()) == (451, 6)


def test_many_small_files_are_not_copied(spark, as_if_huge, tmp_path):
    for name in "abc":
        write_delivery(tmp_path / f"{name}.csv", [make_order(n) for n in range(90)])
    as_if_huge()
    files = csv_files.read_typed_orders(spark, str(tmp_path)).inputFiles()
    assert sorted(files) == sorted(file.as_uri() for file in tmp_path.iterdir())


def test_rejects_large_file_with_unclosed_quote(spark, as_if_huge, tmp_path):
    file = tmp_path / "orders.csv"
    file.write_text(
        "\n".join([HEADER, '"open', *[make_csv_record(make_order().values())] * 450]),
        "utf-8",
    )
    as_if_huge()
    with pytest.raises(Refused, match="quotes .* failed in 1 cases"):
        csv_files.read_typed_orders(spark, str(file))


def test_archive_is_partitioned_by_month_and_idempotent(spark, tmp_path):
    orders = make_df(
        spark, [make_order(1), make_order(1), make_order(2, order_date=None)]
    )
    archive_by_month(orders, str(tmp_path))
    archived_df = archive_by_month(orders, str(tmp_path))
    assert collect_rows(archived_df, *ORDER_COLUMNS) == collect_rows(orders)
    (file,) = set(collect_values(archived_df.filter("month = 3"), F.input_file_name()))
    assert "/year=2024/month=3/" in file
