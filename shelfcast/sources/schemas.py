"""Schemas of the shop's source tables, before and after cleaning.

In the source data, *goods* means a product and *SKUs* are its variants. The misspelling in
``orginal_shop_price`` matches the source files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

PRICE_COLUMNS = ("goods_price", "orginal_shop_price")
CLICK_COLUMNS = ("goods_click", "cart_click", "favorites_click")
TRAFFIC_COUNTS = (*CLICK_COLUMNS, "sales_uv")
PROMOTION_TIMES = ("promote_start_time", "promote_end_time")

# Prepared sales and traffic are partitioned by this column, the first day of a row's month.
MONTH_PARTITION = "data_month"


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing columns required by its schema."""


def require_columns(
    source: str, actual_cols: Iterable[str], required_cols: Iterable[str]
) -> None:
    actual_cols = set(actual_cols)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_cols)}"
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A source table definition: its name, raw column types and type overrides after cleaning."""

    name: str
    raw_types: Mapping[str, str]
    retyped: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.raw_types)

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.raw_types.items()
        )

    @property
    def clean_types(self) -> dict[str, str]:
        return {**self.raw_types, **self.retyped}


UNIVERSE = Table("submit_example", {"sku_id": "string"})

RELATION = Table("goods_sku_relation", {"sku_id": "string", "goods_id": "string"})

SALES = Table(
    "goodsale",
    {
        "data_date": "int",
        "goods_id": "string",
        "sku_id": "string",
        "goods_num": "bigint",
        **dict.fromkeys(PRICE_COLUMNS, "string"),
    },
    retyped={"data_date": "date", **dict.fromkeys(PRICE_COLUMNS, "decimal(18,2)")},
)

TRAFFIC = Table(
    "goodsdaily",
    {
        "data_date": "int",
        "goods_id": "string",
        **dict.fromkeys(TRAFFIC_COUNTS, "bigint"),
    },
    retyped={"data_date": "date"},
)

PROMOTIONS = Table(
    "goods_promote",
    {
        "goods_id": "string",
        "shop_price": "decimal(18,2)",
        "promote_price": "decimal(18,2)",
        **dict.fromkeys(PROMOTION_TIMES, "string"),
    },
    retyped=dict.fromkeys(PROMOTION_TIMES, "date"),
)

GOODS = Table(
    "goodsinfo",
    {
        "goods_id": "string",
        "goods_season": "int",
        "category_id": "bigint",
        "goods_title": "string",
    },
)

SALES_UPDATES = Table(
    "goodsale_updates",
    {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        "change_kind": "string",
        **SALES.raw_types,
    },
)

SAVED_FORECASTS = Table(
    "saved_forecasts",
    {
        "run_id": "string",
        "sku_id": "string",
        **{f"week{n}": "double" for n in range(1, 6)},
    },
)

# Columns that are not required for a forecast run.
OPTIONAL_COLUMNS = frozenset({"category_id", "goods_title"})
