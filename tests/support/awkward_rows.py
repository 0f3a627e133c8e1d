"""Edge-case rows to append to the sample tables. All data is synthetic and deliberately corrupted."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.frames import HEADER, VALID_SALE

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
EMOJI = "\N{EAR OF RICE}"

_MISSING_VALUES = [None, "", "  ", "N/A", " N/A ", "-1.#IND", "1.#QNAN", "nan"]
_EDGE_CASE_NUMBERS = [
    *_MISSING_VALUES,
    *"0 -0 0.5 2.5 3.5 -2.9 1.015 1.004 0.004 .5 4. 1e3 +7 1,200 1.200,50 -₦5 -$5".split(),
    *"1d 0x10 Infinity NaN5 1e999 two FREE ٣ 2147483647.4".split(),
    "3 bags",
    f"{WIDE_SPACE}12\x1f",
    "12\n",
    "9" * 400,
]
_EDGE_CASE_DATES = [
    *_MISSING_VALUES,
    *"25/11/13 11/12/25 11.12.25 13/11/25 09-06-25 10/11/12 69-01-01 68-01-01 1/2/0025".split(),
    *"2024-02-29 2025-02-29 2025-04-31 1677-12-31 1678-01-01 2261-12-31 2262-01-01".split(),
    *"20250609 20251309 2025/6-9 9-JUNE-2025 2025-06-09T7:5:3.123456 2025-6-9T07:05 soon".split(),
    *("25-06-09 00:00", "25-06-09 00:00:01", "25/11/13 10:30", "2025-03-09 02:30:00"),
    *(
        "Sept 9 2025",
        "jun 9, 2025 23:59",
        "2025-06-09 24:00",
        "2025-06-09\n",
        "1.2.2025 0:0",
    ),
]
_EDGE_CASE_SALES_VALUES = {
    "order_id": [
        *_MISSING_VALUES,
        "007",
        "7",
        "so-1",
        'quoted "id", two\r\nlines',
        EMOJI * 16,
        "\\",
    ],
    "order_date": _EDGE_CASE_DATES,
    "product": [
        *_MISSING_VALUES,
        "parboiled rice",
        "p a l m",
        "rise",
        "ym",
        "yan",
        "O-I-L",
        "gaàrí",
    ],
    "region": [
        *_MISSING_VALUES,
        "nOrth\t",
        "Nrth",
        "north east",
        "Süd",
        "West\N{ZERO WIDTH SPACE}",
    ],
    "quantity": _EDGE_CASE_NUMBERS,
    "price": _EDGE_CASE_NUMBERS,
    "total": _EDGE_CASE_NUMBERS,
}
_OUT_OF_RANGE_VALUES = [
    {"order_id": "x" * 33},
    {"product": EMOJI * 21},
    {"region": "eleven long"},
    {"quantity": "2147483648"},
    {"quantity": "-2147483649"},
    {"price": "9999999999.996"},
    {"total": "1e12", "region": "far too long a name"},
]

EDGE_CASE_FILES = [
    None,
    "",
    f"{BOM}\r\n\n",
    HEADER,
    f"{BOM}{HEADER}\rA,2025-06-09,Rice,North,2,10,20\r\rB,2025-06-09,Yam,East,1,5",
    f'\n\n{HEADER},Date\r\n"A\r\n""1""",2025-06-09,27" rice,"North",2,"1,000","N/A",x\r\n""\r\n,,,',
    f'"Order_ID","Date",Product,Region,Quantity,Price,Total\n \n{"9" * 19},+7, 007 ,1e3,.5,x,\n',
    f'{HEADER}\nA,2025-06-09,"Rice,North,2,10,20\n',
    f'{HEADER}\nA,2025-06-09,"Rice" ,North,2,10,20\n',
    f"{HEADER}\nA,2025-06-09,Rice,North,2,10,20,\n",
    "order_id,Date, Product,Region,Quantity,Price\nA,B\n",
    "a;b\n1,2\n",
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``output_dir``, appending edge-case rows."""
    rng = random.Random(7)
    rows_by_table = {
        "raw_sales": _make_raw_sales(rng),
        "staged_sales": _assign_row_ids(_make_edge_case_sales("ST")),
        "sales_corrections": _make_corrections(rng),
        "sales_data": _make_typed_sales(rng),
        "raw_transactions": _make_raw_transactions(rng),
        "revenue_data": _make_typed_transactions(rng),
        "sales_files": [
            {"file_id": -1 - n, "file_name": "odd.csv", "content": content}
            for n, content in enumerate(EDGE_CASE_FILES)
        ],
        "revenue_workbooks": [{"workbook_id": -1, "file_name": "absent.xlsx"}],
        "product_labels": [],
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")


def _assign_row_ids(rows: list[dict]) -> list[dict]:
    return [row | {"row_id": index - len(rows)} for index, row in enumerate(rows)]


def _make_edge_case_sales(prefix: str) -> list[dict]:
    """Build a separate order for each edge-case value so that every value affects the result."""
    return [
        VALID_SALE | {"order_id": f"{prefix}-{column}-{index}", column: value}
        for column, values in _EDGE_CASE_SALES_VALUES.items()
        for index, value in enumerate(values)
    ]


def _make_raw_sales(rng: random.Random) -> list[dict]:
    hot_key_rows = [VALID_SALE | {"quantity": rng.choice("0123")} for _ in range(1_000)]
    rows = _make_edge_case_sales("RAW") + [
        VALID_SALE | {"order_id": "U"} | override for override in _OUT_OF_RANGE_VALUES
    ]
    rows = [row | {"export_id": 1_000 + index // 3} for index, row in enumerate(rows)]
    rows += [row | {"export_id": rng.randrange(990, 1_010)} for row in hot_key_rows]
    return _assign_row_ids(
        [row | {"received_at": datetime(2025, 3, 9, 2, 30)} for row in rows]
    )


def _make_corrections(rng: random.Random) -> list[dict]:
    rows = [row | {"batch_id": 100} for row in _make_edge_case_sales("FIX")]
    rows += [
        VALID_SALE | override | {"batch_id": 101 + n}
        for n, override in enumerate(_OUT_OF_RANGE_VALUES)
    ]
    rows += [VALID_SALE | {"batch_id": 110}] * 2 + [
        VALID_SALE | {"batch_id": 111, "price": None}
    ]
    for batch_id in range(120, 150):
        date_update = {
            "order_date": rng.choice(["2031-01-01", "2031-02-01"]),
            "batch_id": batch_id,
        }
        rows.append(
            VALID_SALE
            | {"order_id": "TYPED-0", "total": rng.choice("12")}
            | date_update
        )
    rng.shuffle(rows)
    return _assign_row_ids(rows)


def _make_typed_sales(rng: random.Random) -> list[dict]:
    def make_sale(
        order_date: date, product: str, quantity: int, price: str, total: str
    ) -> dict:
        values = (
            order_date,
            product,
            product[:10],
            quantity,
            Decimal(price),
            Decimal(total),
        )
        return dict(zip(list(VALID_SALE)[1:], values))

    rows = [
        make_sale(date(2019, 5, 5), "Alone", 1, "1.00", "1.00"),
        make_sale(date(2020, 11, 30), "Tie", 3, "1.00", "200.00"),
        make_sale(date(2020, 12, 31), "Tie", 0, "1.00", "202.01"),
        make_sale(date(2021, 2, 1), "Tie", -2, "1.00", "-402.01"),
        make_sale(date(2021, 3, 1), "", 2**31 - 1, "9999999999.99", "999999999999.99"),
        make_sale(date(2021, 3, 1), "", 2**31 - 1, "-9999999999.99", "999999999999.99"),
        make_sale(date(2021, 4, 1), "", 1, "0.00", "0.00"),
        make_sale(date(2021, 4, 1), "Zero", 0, "0.00", "0.00"),
    ]
    for _ in range(500):
        price = f"{rng.choice([1, 1, 1, 1, 100]) * rng.randrange(900, 1_100) / 100:.2f}"
        rows.append(make_sale(date(2022, 6, 1), "Hot", 1, price, price))
    return [row | {"order_id": f"TYPED-{index}"} for index, row in enumerate(rows)]


def _make_raw_transactions(rng: random.Random) -> list[dict]:
    def sample_value(typical: list, edge_cases: list) -> str | None:
        return rng.choice(edge_cases if rng.random() < 0.2 else typical)

    amount_columns = (
        "unit_price",
        "quantity",
        "discount_amount",
        "tax_amount",
        "shipping_amount",
    )
    rows = [
        {
            "transaction_id": sample_value(["TX"], _MISSING_VALUES),
            "transaction_timestamp": sample_value(
                ["2025-03-09 02:30:00", "10/03/2025"], _EDGE_CASE_DATES
            ),
            "order_id": sample_value(["HOT", f"ODD-{index}"], _MISSING_VALUES),
            "customer_full_name": sample_value(["Guest"], _MISSING_VALUES),
            "customer_country": sample_value(
                ["Orrowey"], [f"{WIDE_SPACE}Orrowey", *_MISSING_VALUES]
            ),
            "product_name": sample_value(
                ["Desk Lamp"], ["DESK LAMP ", "desk lmap", "42", "É", None]
            ),
            "currency_code": sample_value(["ORW"], ["orw", None]),
            **{
                name: sample_value(
                    ["1", "2", "3"], [*_EDGE_CASE_NUMBERS, "999999999999.99"]
                )
                for name in amount_columns
            },
            "revenue": sample_value(["#N/A", "10.5"], [*_EDGE_CASE_NUMBERS, "1e12"]),
        }
        for index in range(900)
    ]
    rows_with_ids = _assign_row_ids(rows)
    return rows_with_ids + rows_with_ids[:50]


def _make_typed_transactions(rng: random.Random) -> list[dict]:
    names = ["Guest"] * 12 + [
        f" Guest{WIDE_SPACE}",
        "guest",
        EMOJI,
        "\N{FULLWIDTH TILDE}",
        " ",
        None,
    ]
    rows = [
        {
            "transaction_timestamp": datetime(
                2025, 3, 9 + rng.randrange(2), 2, 30, 0, 1
            ),
            "customer_full_name": rng.choice(names),
            "customer_country": rng.choice(["Orrowey", None]),
            "product_name": rng.choice(["Desk Lamp", "Desk Lamps", None]),
            "revenue": rng.choice(
                [None, Decimal("-5.25"), Decimal("0.00"), Decimal("7.10")]
            ),
        }
        for _ in range(400)
    ]
    rows += [
        {
            "transaction_timestamp": datetime(2022, 1, 31, 23, 59, 59),
            "customer_full_name": f"Tie {n}",
        }
        for n in range(30)
    ]
    rows.append(
        {"transaction_timestamp": datetime(2028, 1, 1), "revenue": Decimal("1.00")}
    )
    return [row | {"order_id": f"ODD-{index}"} for index, row in enumerate(rows)]
