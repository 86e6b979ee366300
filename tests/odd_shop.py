"""A small retail dataset with data quality issues. All data, including corrupt text, is synthetic.

Any value may be null, and there are duplicate rows and keys. The data is skewed: one customer, one
order and one product each account for about a third of the rows in their tables.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from starloom.schemas import SOURCES

_ADDRESSES = [
    ("01000", "alba", "AA"),
    ("01001", "alba", "AA"),
    ("01000", " Álba", "aa"),
    ("01000", "a\u0301lba", "AA"),
    ("1000", "alba", "BB"),
    ("02000", "bela  vista", "BB"),
    ("02000", "bela vista", "BB"),
    ("03000", 'cora, "north"\n\ngate\\', "CC"),
]
_STATUSES = ["delivered"] * 16 + ["canceled", "unavailable", "shipped", "Delivered "]
_BAD_TIMESTAMPS = [
    "2023-02-30 10:00:00",
    "2023-05-01",
    "2023-05-01T10:00:00",
    " 2023-5-1 9:0:0 ",
]
_BAD_NUMBERS = [
    "12,50",
    "$5",
    "tbd",
    " 7 ",
    "-3",
    "0",
    "1.5e+01",
    "2.0000000005",
    "9e40",
    "900",
]
_DAYS = [date(2022, 11, 4) + timedelta(days=13 * n) for n in range(33)]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows for every raw export, keyed by table name."""
    rng = Random(seed)
    records = _generate_records(rng)
    raw_tables = {
        f"raw_{name}": _add_lineage(rng, rows) for name, rows in records.items()
    }
    customer_changes = [
        (
            _generate_skewed_id(rng, "u", 50),
            *rng.choice(_ADDRESSES),
            rng.choice(_DAYS[-12:]),
        )
        for _ in range(120)
    ]
    next_products = records["products"][10:80] + _generate_products(rng, range(70, 190))
    return {
        **raw_tables,
        "raw_products_next": _add_lineage(rng, next_products),
        "stg_customer_changes": _inject_nulls_and_duplicates(rng, customer_changes),
        "landing_lines": _generate_landing_lines(rng, raw_tables),
    }


def _generate_skewed_id(rng: Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _generate_timestamp(rng: Random, day: date) -> str:
    valid_timestamp = f"{day} {rng.choice([9, 15]):02d}:00:00"
    return rng.choice(_BAD_TIMESTAMPS) if rng.random() < 0.05 else valid_timestamp


def _number(rng: Random) -> str:
    valid_number = f"{rng.randrange(2, 9) * 2.45:.2f}"
    return rng.choice(_BAD_NUMBERS) if rng.random() < 0.1 else valid_number


def _generate_products(rng: Random, id_range: range) -> list[tuple]:
    categories = ["toys", "books", "garden", "TOYS", "unknown"]
    return [
        (f"p{n}", rng.choice(categories), *(_number(rng) for _ in range(4)), _DAYS[-1])
        for n in id_range
    ]


def _generate_records(rng: Random) -> dict[str, list[tuple]]:
    """Generate records for each source, with the event date as the last field."""
    order_dates = {f"o{n}": rng.choice(_DAYS) for n in range(160)}
    orders = [
        (
            "o0",
            "c0",
            "delivered",
            *[f"{order_dates['o0']} 09:00:00"] * 3,
            order_dates["o0"],
        )
    ]
    for order_id, day in list(order_dates.items())[1:150]:
        timestamps = (
            _generate_timestamp(rng, day + timedelta(days=n))
            for n in (0, rng.randrange(-1, 9), 5)
        )
        orders.append(
            (order_id, f"c{order_id[1:]}", rng.choice(_STATUSES), *timestamps, day)
        )
    customers = [
        (
            f"c{order_id[1:]}",
            _generate_skewed_id(rng, "u", 40),
            *rng.choice(_ADDRESSES),
            day,
        )
        for order_id, day in order_dates.items()
    ]
    items, payments = [], []
    for n in range(600):
        order_id = _generate_skewed_id(rng, "o", 160)
        product_id = _generate_skewed_id(
            rng, "p", 200 if order_id == "o0" or n % 5 == 0 else 20
        )
        amounts = _number(rng), _number(rng)
        items.append(
            (
                order_id,
                str(n),
                product_id,
                _generate_timestamp(rng, order_dates[order_id]),
                *amounts,
                order_dates[order_id],
            )
        )
    for n in range(450):
        order_id = _generate_skewed_id(rng, "o", 160)
        payment_type = rng.choice(["card", "voucher"])
        instalments = rng.choice(["1", "03", "3.0"])
        payments.append(
            (
                order_id,
                str(n),
                payment_type,
                instalments,
                _number(rng),
                order_dates[order_id],
            )
        )
    return {
        "orders": orders,
        "customers": customers,
        "order_items": items,
        "order_payments": payments,
        "products": _generate_products(rng, range(180)),
    }


def _inject_nulls_and_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Inject random nulls, duplicate rows and duplicate keys, leaving the first row unchanged."""
    first, rest = rows[0], rows[1:]
    rest += [
        row[:1] + rng.choice(rest)[1:] for row in rng.sample(rest, len(rest) // 15)
    ]
    rest += [
        row[:2] + rng.choice(rest)[2:] for row in rng.sample(rest, len(rest) // 15)
    ]
    rest = [
        tuple(None if rng.random() < 0.04 else value for value in row) for row in rest
    ]
    return [first, *rest, *rng.sample(rest, len(rest) // 15)]


def _add_lineage(rng: Random, records: list[tuple]) -> list[tuple]:
    rows = []
    for *values, day in _inject_nulls_and_duplicates(rng, records):
        day = (day or _DAYS[0]) + timedelta(days=rng.choice([1] * 8 + [31, 70]))
        rows.append(
            (*values, datetime(day.year, day.month, day.day, 2), f"load_{day}.csv")
        )
    return rows


def _generate_landing_lines(
    rng: Random, raw_tables: dict[str, list[tuple]]
) -> list[tuple]:
    files = {
        "order_ratings_1.csv": "order_id,stars\no1,5\n",
        "orders_9.csv": "order_id,unused\n",
    }
    for source in SOURCES:
        rows = [dict(zip(source.columns, row)) for row in raw_tables[source.raw_table]]
        headers = [source.columns, ["note", *source.columns[::-1]], source.columns[:-1]]
        for n, header in enumerate(headers):
            files[f"{source.name}_{n}.csv"] = _render_csv(
                rng, header, rows[n::3], n == 1
            )
    return [
        (file_name, line_number, line)
        for file_name, text in files.items()
        for line_number, line in enumerate(text.split("\n")[:-1], 1)
    ]


def _render_csv(
    rng: Random, header: list[str], rows: list[dict], quote_all: bool
) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    writer = csv.writer(buffer, lineterminator="\n", quoting=quoting)
    writer.writerow(header)
    for row in rows:
        fields = [
            row.get(name) or rng.choice(["", "NA", "null", "na"]) for name in header
        ]
        row_variants = [[fields]] * 30 + [[fields[:-2]], [[*fields, ""]], [[], fields]]
        writer.writerows(rng.choice(row_variants))
    return buffer.getvalue()
