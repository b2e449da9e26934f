"""Ratio features, built as Spark SQL expression strings from column names.

Feature tables repeat these expressions for every window. A SQL string costs one JVM call instead
of one per operator, which keeps plan construction fast even with a hundred columns.
"""

from __future__ import annotations

# Added to the list price in the denominator to avoid division by zero.
PRICE_EPSILON = 0.001


def divide_or_null(numerator: str, denominator: str) -> str:
    """Build a division that yields null if either operand is null or the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def mean_price(total_cents: str, count: str) -> str:
    return divide_or_null(total_cents, f"100 * {count}")


def discount_ratio(price: str, list_price: str) -> str:
    """Return the ratio of price paid to list price. A list price of 0 yields ``1000 * price``."""
    return divide_or_null(price, f"{list_price} + {PRICE_EPSILON}D")


def click_total_and_shares(
    page_clicks: str, cart_clicks: str, fav_clicks: str
) -> dict[str, str]:
    """Return expressions for total clicks and each click type's share of the total."""
    total_clicks = f"{page_clicks} + {cart_clicks} + {fav_clicks}"
    return {
        "total_click": total_clicks,
        "goods_click_percent": divide_or_null(page_clicks, total_clicks),
        "goods_cart_click_percent": divide_or_null(cart_clicks, total_clicks),
        "goods_fav_click_percent": divide_or_null(fav_clicks, total_clicks),
    }


def clicks_per_buyer(
    page_clicks: str, cart_clicks: str, fav_clicks: str, buyers: str
) -> dict[str, str]:
    """Return a clicks-per-buyer expression for each of the three click types."""
    return {
        "goods_click_per_uv": divide_or_null(page_clicks, buyers),
        "goods_cart_click_per_uv": divide_or_null(cart_clicks, buyers),
        "goods_fav_click_per_uv": divide_or_null(fav_clicks, buyers),
    }


def zero_filled_exprs(exprs: dict[str, str]) -> list[str]:
    """Return aliased select expressions that replace null results with 0."""
    return [f"coalesce({expr}, 0) AS {name}" for name, expr in exprs.items()]
