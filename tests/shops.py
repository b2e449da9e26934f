"""Small shop datasets for tests. All rows are synthetic, and malformed values are intentional."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_COUNT = pa.int64()
_MONEY = pa.decimal128(18, 2)
_SALES = {
    "data_date": pa.int32(),
    "goods_id": _TEXT,
    "sku_id": _TEXT,
    "goods_num": _COUNT,
    "goods_price": _TEXT,
    "orginal_shop_price": _TEXT,
}
_LINES = {"file_name": _TEXT, "line_no": _COUNT, "line_text": _TEXT}
SCHEMAS = {
    "submit_example": {"sku_id": _TEXT},
    "goods_sku_relation": {"sku_id": _TEXT, "goods_id": _TEXT},
    "goodsale": _SALES,
    "goodsdaily": {
        "data_date": pa.int32(),
        "goods_id": _TEXT,
        **dict.fromkeys(
            ["goods_click", "cart_click", "favorites_click", "sales_uv"], _COUNT
        ),
    },
    "goods_promote": {
        "goods_id": _TEXT,
        "shop_price": _MONEY,
        "promote_price": _MONEY,
        "promote_start_time": _TEXT,
        "promote_end_time": _TEXT,
    },
    "goodsinfo": {
        "goods_id": _TEXT,
        "goods_season": pa.int32(),
        "category_id": _COUNT,
        "goods_title": _TEXT,
    },
    "saved_forecasts": {
        "run_id": _TEXT,
        "sku_id": _TEXT,
        **{f"week{n}": pa.float64() for n in range(1, 6)},
    },
    "goodsale_updates": {
        "update_id": _COUNT,
        "received_at": pa.timestamp("us"),
        "change_kind": _TEXT,
        **_SALES,
    },
    "goodsale_csv": _LINES,
    "goodsdaily_csv": _LINES,
}


def add_part(input_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet part file, simulating an incremental load."""
    schema = pa.schema(SCHEMAS[table_name])
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write(input_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``input_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_part(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def write_files(base_dir: Path, files: dict[str, list[str]]) -> str:
    """Write text files with the given lines under ``base_dir`` and return its path."""
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return str(base_dir)


# K1 has fact rows on both boundaries of the five-week window before 2018-01-01, and K2 shares its
# goods_id. K3 has prices with thousands separators and clicks without buyers. K4 last sold the day
# before the window. K5 has a list price of 0 and no other facts. K9 is not in submit_example.
TINY_TABLES = {
    "submit_example": [("K1",), ("K2",), ("K3",), ("K4",), ("K5",)],
    "goods_sku_relation": [
        ("K1", "G1"),
        ("K2", "G1"),
        ("K3", "G2"),
        ("K4", "G1"),
        ("K5", "G3"),
        ("K9", "G9"),
    ],
    "goodsale": [
        (20170501, "G1", "K1", 7, "10.00", "20.00"),
        (20170508, "G1", "K2", 3, "30.00", "30.00"),
        (20171126, "G1", "K4", 9, "10.00", "10.00"),
        (20171127, "G1", "K1", 2, "10.00", "20.00"),
        (20171210, "G1", "K2", 2, "30.00", "30.00"),
        (20171215, "G3", "K5", 1, "8.00", "0.00"),
        (20171220, "G9", "K9", 4, "5.00", "5.00"),
        (20171225, "G1", "K1", 1, "12.00", "20.00"),
        (20171228, "G2", "K3", 5, "1,200.50", "2,401.00"),
        (20171231, "G1", "K1", 3, "14.00", "20.00"),
        (20180101, "G1", "K1", 100, "10.00", "20.00"),
    ],
    "goodsdaily": [
        (20171201, "G1", 50, 20, 5, 3),
        (20171220, "G9", 1, 1, 1, 1),
        (20171228, "G2", 8, 0, 0, 0),
        (20171230, "G1", 10, 10, 5, 1),
        (20180101, "G1", 999, 999, 999, 999),
    ],
    "goods_promote": [
        ("G1", Decimal(20), Decimal(16), "2017-11-27", "2017-12-05"),
        ("G1", Decimal(20), Decimal(12), "2017-12-20 00:00:00", "2017-12-31 23:59:59"),
        ("G1", Decimal(20), Decimal(1), "2017-12-25", "2018-01-01"),
        ("G2", Decimal(2401), Decimal(1000), "2017-11-26", "2017-12-10"),
    ],
    "goodsinfo": [("G1", 1, 10, "Scarf"), ("G2", 4, 20, "Coat"), ("G9", 0, 10, "Belt")],
}

SALES_FILES = {
    "plain.csv": [
        "data_date,goods_id,sku_id,goods_num,goods_price,orginal_shop_price",
        "20180605,G1,K1,2,10.5,20",
        "20180605,G1,K1,2,10.5,20",
        '20180606,"G,""2""", K2 ,+3,"1,200.505"," 2.675 ",surplus,"more, still"',
        '"20180607","","","","",""',
        "20180607,G1,K1,1.5,n/a,1e3",
        "20180607,G1,K1, 1,-0.005,.5",
        "20180608,G1,K1,1234567890123456789,1234567890123456,12.",
        '20180608,G1,K1,-1,1,1,"' + 'long "" text, ' * 5000 + '"',
        "",
        "20180605,G1,K1,2,10.5",
        "data_date,goods_id,sku_id,goods_num,goods_price,orginal_shop_price",
        "20180631,G1,K1,1,1,1",
        " 20180605,G1,K1,1,1,1",
        "09990101,G1,K1,1,1,1",
        '20180605,G1,K1,1,1,"cut off',
        '20180605,G1,K1,1,1,1,12" wide',
        '20180605,"G1"x,K1,1,1,1',
    ],
    "no header+1.csv": [
        "20180609,G1,K1,1,1,1",
        "20180609,G1,K1,1,1,1",
        "20180605,G3,K5,4,2,2",
    ],
    "blank_first_line.csv": ["", "20180610,G1,K2,1,3,3"],
    "header_only.csv": ["day,goods,sku,units,paid,list"],
}

TRAFFIC_FILES = {
    "usual.csv": [
        "data_date,goods_id,goods_click,cart_click,favorites_click,sales_uv",
        "20180605,G1,10,3,2,1",
        '"20180606"," G,1","","x","-2","+1"',
        "20180605,G1,10,3,2",
        "20180605,G1,10,3,2,1,0",
        "2018-06-05,G1,10,3,2,1",
        '20180605,G"1,10,3,2,1',
    ],
    "shuffled.csv": [
        'sales_uv,remark,"goods_id",,goods_click,data_date,goods_click,Cart_Click',
        '1,"a, b",G2,,7,20180607,99,5',
    ],
    "no_day.csv": ["goods_id,goods_click", "G1,20180605"],
    "broken_header.csv": ['data_date,"goods_id', "20180605,G1"],
}

INVALID_DATE_KEYS = [
    None,
    0,
    -20171201,
    201712,
    20171131,
    20171200,
    20180229,
    20171301,
    99999999,
]
_OUT_OF_RANGE_DATE_KEYS = [10000101, 19700101, 20160229, 20170228, 20991231, 99991231]
_UNPARSEABLE_PRICES = [None, "", "n/a", "NaN", "1 200.50", "7\n", "9" * 40]
_EDGE_CASE_PRICES = [*_UNPARSEABLE_PRICES, "0", "-3.005", " 2.675 ", "1,200.5"]
_EDGE_CASE_TIMES = [
    None,
    "",
    "0000-00-00",
    "2017/12/05",
    "2018-02-30",
    " 2017-12-05",
    "2099-12-31",
]
_EDGE_CASE_TITLES = [
    None,
    "",
    " padded ",
    'a "b", c',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#頭巾",
]
_EDGE_CASE_FORECASTS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -1.5,
    0.0,
    500.0,
]


def to_archive_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Convert files to line archive rows, in reverse order and with gaps in the line numbers."""
    rows = [
        (name, 5 + 2 * n, line) for name in files for n, line in enumerate(files[name])
    ]
    return rows[::-1]


class _EdgeCaseShopGenerator:
    """Generate shop data with 10% edge-case values and a third of the sales skewed to one SKU."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.goods = [f"G{n}" for n in range(10)] + ["g1", "G1 ", "", 'G"ü,']
        self.skus = [f"K{n}" for n in range(36)] + ["k1", " K1", "", "K,😀"]
        self.goods_of = {sku: self.random.choice(self.goods) for sku in self.skus}

    def or_odd(self, value, edge_cases):
        return self.random.choice(edge_cases) if self.random.random() < 0.1 else value

    def day(self) -> date:
        return date(2017, 3, 1) + timedelta(days=self.random.randrange(461))

    def day_key(self) -> int | None:
        return self.or_odd(
            int(f"{self.day():%Y%m%d}"), INVALID_DATE_KEYS + _OUT_OF_RANGE_DATE_KEYS
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def sale(self) -> tuple:
        active_skus = self.skus[:30] + self.skus[36:]
        (sku,) = self.random.choices(
            active_skus, [(n + 1) ** -1.3 for n in range(len(active_skus))]
        )
        return (
            self.day_key(),
            self.or_odd(self.goods_of[sku], [None, None, None, *self.goods]),
            self.or_odd(sku, [None, "unknown"]),
            self.or_odd(self.random.randint(1, 4), [None, 0, -1, -9, 60]),
            self.or_odd(f"{self.random.uniform(5, 1500):,.2f}", _EDGE_CASE_PRICES),
            self.or_odd(f"{self.random.uniform(5, 1500):,.2f}", _EDGE_CASE_PRICES),
        )

    def visit(self) -> tuple:
        counts = (
            self.or_odd(self.random.randrange(limit), [None, -1])
            for limit in (40, 6, 3, 3)
        )
        return (
            self.day_key(),
            self.or_odd(self.random.choice(self.goods[1:]), [None]),
            *counts,
        )

    def promotion(self) -> tuple:
        start = self.day()
        end = start + timedelta(
            days=self.or_odd(self.random.randrange(12), [-1, -90, 70])
        )
        prices = (Decimal(self.random.randrange(10_000)) / 100 for _ in range(2))
        return (
            self.or_odd(self.random.choice(self.goods[:-3]), [None]),
            *(self.or_odd(price, [None, Decimal(0)]) for price in prices),
            self.or_odd(f"{start}", _EDGE_CASE_TIMES),
            self.or_odd(f"{end} 23:59:59", _EDGE_CASE_TIMES),
        )

    def update(self, update_id: int, sales: list[tuple]) -> tuple:
        date_key, _, sku, *_ = (
            self.random.choice(sales[:150]) if update_id % 4 else self.sale()
        )
        _, goods_id, _, *values = self.sale()
        kind = self.or_odd(
            self.random.choice(["upsert", "upsert", "delete"]), [None, "UPSERT"]
        )
        received_at = datetime(2018, 5, 20, 23, 30) + timedelta(
            hours=self.random.randrange(3)
        )
        return (update_id, received_at, kind, date_key, goods_id, sku, *values)

    def saved_forecasts(self) -> list[tuple]:
        base_forecasts = {sku: round(self.random.uniform(0, 6), 2) for sku in self.skus}
        rows = [
            (
                run_id,
                sku,
                *(
                    self.or_odd(base_forecasts[sku], _EDGE_CASE_FORECASTS)
                    for _ in range(5)
                ),
            )
            for run_id in ("20180129_091500", "20180202_174210", "Z run", "a/b")
            for sku in self.random.sample(self.skus, 34)
        ]
        return [*rows, ("20180205_000000", "K1", 1.0, None, 1.0, 1.0, 1.0)]

    def tables(self) -> dict[str, list[tuple]]:
        sales = self.with_copies([self.sale() for _ in range(4000)])
        seasons = [0, 1, 2, 3, 4, None, 9, -1]
        return {
            "submit_example": [
                (sku,) for n, sku in enumerate(self.skus) if n % 7 not in (2, 5)
            ],
            "goods_sku_relation": [
                (sku, self.or_odd(goods_id, [None]))
                for sku, goods_id in self.goods_of.items()
                if sku != "K3"
            ],
            "goodsale": sales,
            "goodsdaily": self.with_copies([self.visit() for _ in range(3000)]),
            "goods_promote": self.with_copies([self.promotion() for _ in range(300)]),
            "goodsinfo": [
                (
                    goods_id,
                    seasons[n % 8],
                    [7, 2**60 + 1, None][n % 3],
                    _EDGE_CASE_TITLES[n % 8],
                )
                for n, goods_id in enumerate(self.goods[2:])
            ],
            "saved_forecasts": self.saved_forecasts(),
            "goodsale_updates": self.with_copies(
                [self.update(n, sales) for n in range(400)]
            ),
            "goodsale_csv": to_archive_rows(SALES_FILES),
            "goodsdaily_csv": to_archive_rows(TRAFFIC_FILES),
        }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    return _EdgeCaseShopGenerator(seed).tables()
