"""A small snapshot that is as awkward as the tables' guarantees allow.

All values are made up for the tests, and the broken ones are broken on purpose. They are drawn
from short lists, so that repeats, ties and near-misses are common.
"""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderhouse.schemas import ORDER_COLUMNS, PRODUCT_IDS, STATUSES
from orderhouse.sources.snapshot import TABLE_SCHEMAS, table_path

NAMES = [
    *[
        "Ann",
        "ann",
        "Ann ",
        " Ann",
        "NA",
        "null",
        " ",
        "#1",
        "back\\slash\\",
        'say \\"hi\\"',
    ],
    *["a,b", '"', '""', 'x"', "two\nlines", "two\r\nlines", "cr\r", "\n", "﻿mark"],
    *["田中　太郎", "é", "é", "￮", "𠮷", "𠮷" * 100],
]
CUSTOMERS = [f"C-{n:04d}" for n in range(25)] + [
    "C-0001 ",
    "c-0001",
    "C-0001\n",
    "￮",
    "𠮷",
]
EDGE_CASE_ORDER_IDS = [
    "ORD-000001 ",
    "ORD-000001 |",
    "ord-000001",
    "#7",
    "it's",
    "￮",
    "𠮷",
    "a,b",
]
EDGE_CASE_NUMBERS = [
    *[
        "2.0",
        "+3",
        " 2 ",
        "007",
        "0",
        "-1",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
    ],
    *[
        "-2147483649",
        "9" * 45,
        "0" * 45 + "1",
        "2.00",
        "2.",
        ".0",
        "1e3",
        "３",
        "2\n",
        "\t2",
        "+",
    ],
]
EDGE_CASE_DATES = [
    *[
        "2024-02-30",
        "2023-02-29",
        "2024-3-7",
        "2024",
        "2024-01-05 ",
        "2024-01-05\n",
        "0000-01-01",
    ],
    *[
        "2024-01-05T00:00",
        "20240105",
        "+2024-01-05",
        "２０２４-01-05",
        "1582-10-10",
        "0001-01-01",
    ],
]


def write_snapshot(folder, tables):
    """Write rows, given as dicts per table name, as a snapshot. Other tables are left empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def generate_edge_case_tables(seed):
    draw = random.Random(seed)
    days = [date(2022, 12, 1) + timedelta(n) for n in range(470)]
    return {
        "order_feed": _generate_feed(draw),
        "csv_records": _generate_csv_records(draw),
        "order_export": _with_duplicates(
            draw,
            [_inject_invalid_values(draw, _generate_order(draw)) for _ in range(200)],
        ),
        "order_changes": _generate_changes(draw),
        "staged_orders": [
            {**_inject_invalid_values(draw, _generate_order(draw)), "order_id": id_}
            for id_ in _generate_order_ids(draw)
        ],
        "fact_orders": [
            {
                **_generate_order(draw),
                "order_id": id_,
                "amount": draw.choice([-5, 0, 100, 200, 2**40]),
            }
            for id_ in _generate_order_ids(draw)
        ],
        "dim_customer": [
            {"customer_id": id_, "customer_name": draw.choice(NAMES)}
            for id_ in draw.sample([*CUSTOMERS, "", "C-9999"], 20)
        ],
        "dim_product": [
            {
                "product_id": id_,
                "product_name": draw.choice(NAMES[:3]),
                "unit_price": price,
            }
            for id_, price in [
                ("P001", 100),
                ("P002", -7),
                ("P003 ", 2**31 - 1),
                ("P006", 100),
            ]
        ],
        "dim_date": [
            {
                "date_id": day,
                "year": day.year,
                "quarter": 1,
                "month": draw.randint(1, 2),
                "day": 1,
            }
            for day in draw.sample(days, 350)
        ],
        "job_watermarks": [
            {"job_name": "ORDERS_ETL", "last_loaded_at": date(2042, 1, 1)},
            {
                "job_name": ["orders_etl", "orders_backfill"][seed % 2],
                "last_loaded_at": days[395],
            },
        ],
    }


def _generate_order_ids(draw):
    return (
        draw.sample([f"ORD-{n:06d}" for n in range(150)], 90)
        + EDGE_CASE_ORDER_IDS
        + [""]
    )


def _generate_order(draw):
    near = draw.choice([date(2023, 1, 1), date(2023, 12, 31), date(2024, 2, 29)])
    usual_id = f"ORD-{draw.randrange(150):06d}"
    return {
        "order_id": (
            draw.choice(EDGE_CASE_ORDER_IDS) if draw.random() < 0.1 else usual_id
        ),
        "customer_id": CUSTOMERS[0] if draw.random() < 0.33 else draw.choice(CUSTOMERS),
        "customer_name": draw.choice(NAMES),
        "product_id": draw.choice([*PRODUCT_IDS, "P001", "P006"]),
        "product_name": draw.choice(NAMES[:3] + NAMES[10:12]),
        "quantity": draw.choice([1, 1, 2, 1_500_000]),
        "unit_price": draw.choice([100, 100, 24_800]),
        "order_date": near + timedelta(draw.randint(-2, 2)),
        "status": draw.choice(STATUSES),
    }


def _inject_invalid_values(draw, order):
    """A typed order, perhaps with some nulls and invalid values."""
    order = dict(order)
    while draw.random() < 0.3:
        column = draw.choice(ORDER_COLUMNS)
        numbers = [None, 0, -3]
        odd = {"quantity": numbers, "unit_price": numbers, "order_date": [None]}
        order[column] = draw.choice(
            odd.get(column, [None, "", "Completed", "pending ", "P001 "])
        )
    return order


def _to_raw_order(draw, order):
    cells = {
        name: None if value is None else str(value) for name, value in order.items()
    }
    for column in ("quantity", "unit_price", "order_date"):
        if draw.random() < 0.1:
            cells[column] = draw.choice(
                EDGE_CASE_DATES if column == "order_date" else EDGE_CASE_NUMBERS
            )
    return cells


def _with_duplicates(draw, rows):
    rows = rows + draw.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    draw.shuffle(rows)
    return rows


def _generate_increment(draw, flaw, days_later=0):
    """Raw rows with distinct ids, but for the ``flaw`` that gets an increment refused."""
    orders = [
        {**_generate_order(draw), "order_id": id_}
        for id_ in draw.sample(_generate_order_ids(draw), 50)
    ]
    for order in orders:
        order["order_date"] += timedelta(draw.choice([0, days_later]))
    rows = [
        _to_raw_order(
            draw, {**_inject_invalid_values(draw, o), "order_id": o["order_id"]}
        )
        for o in orders
    ]
    if flaw == "repeats":
        return _with_duplicates(draw, rows)
    if flaw == "overlong":
        return [
            {**row, "customer_name": "x" * 101} if n < 8 else row
            for n, row in enumerate(rows)
        ]
    return [*rows, dict.fromkeys(ORDER_COLUMNS), {**rows[0], "quantity": "0"}]


def _generate_feed(draw):
    rows = [
        {"delivery_date": date(2024, 1, 1) + timedelta(30 * n), **row}
        for n, flaw in enumerate([None, "repeats", None, "overlong", None])
        for row in _generate_increment(draw, flaw, days_later=4 * n)
    ]
    draw.shuffle(rows)
    rows.append({"delivery_date": date(2024, 1, 2), **dict.fromkeys(ORDER_COLUMNS)})
    return [{"line_id": number - 5, **row} for number, row in enumerate(rows)]


def _generate_changes(draw):
    moments = [
        datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2024, 4, 1, tzinfo=UTC),
    ]
    rows = []
    for change_id in draw.sample(range(1000), 400):
        order = _generate_order(draw)
        order_id = "ORD-000001" if draw.random() < 0.2 else order["order_id"]
        updated_at = draw.choice(moments) + timedelta(
            seconds=draw.choice([0, 0.5, 1, -1, 5000])
        )
        change = {
            "change_id": change_id,
            "updated_at": updated_at,
            "order_id": order_id,
        }
        if draw.random() < 0.93:
            order["customer_id"] = f"C-{order_id[-2:]}"
        rows.append({**_inject_invalid_values(draw, order), **change})
    return _with_duplicates(draw, rows)


def _generate_csv_records(draw):
    def record(cells):
        return ",".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if any(special in cell for special in ',"\r\n') or draw.random() < 0.1
                else cell
            )
            for cell in (cell or "" for cell in cells)
        )

    usual = list(ORDER_COLUMNS)
    shuffled = draw.sample([*ORDER_COLUMNS, "a,b", "", "", "memo"], 13)
    files = [
        (usual, record(usual), None),
        (shuffled, record(shuffled), None),
        (usual, '﻿"order_id",' + record(usual[1:]), None),
        (usual, record(usual), "repeats"),
        (usual, record(usual), "overlong"),
        ([*usual, "status"], record([*usual, "status"]), None),
        (usual, record(["Order_ID", " customer_id", *usual[2:]]), None),
        *((usual, header, None) for header in (None, "", "﻿", '"' + ",".join(usual))),
    ]
    broken = [
        None,
        "",
        " ",
        "a,b",
        ",,,,,,,,",
        '"open',
        'a"b,,,,,,,,',
        '"a"b,,,,,,,,',
        "," * 20,
    ]
    rows = [{"file_id": 0, "record_no": 2, "record_text": record(usual)}]
    for file_id, (columns, header, flaw) in enumerate(files, start=1):
        texts = [
            record(row.get(name) for name in columns)
            for row in _generate_increment(draw, flaw)
        ]
        for record_no, text in enumerate([header, *texts, *broken, header], start=1):
            rows.append(
                {"file_id": file_id, "record_no": record_no, "record_text": text}
            )
    draw.shuffle(rows)
    return [*rows, {"file_id": 99, "record_no": 1, "record_text": record(usual)}]
