"""Report and quarantine rows that need manual review."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from shelfcast.sources.files import Location
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import save_table

logger = logging.getLogger(__name__)


class BadDataError(ValueError):
    """Raised in strict mode for invalid rows that would otherwise only be reported."""


def report_rows(
    df: DataFrame, target: Location, description: str, *, strict: bool = False
) -> int:
    """Write invalid rows as Parquet, overwriting any previous report, and return the row count.

    If the report is not empty, log a warning or, if ``strict``, raise after writing it.
    """
    count = save_table(df, target).count()
    if count:
        message = f"{count} {description}; see {target}"
        if strict:
            raise BadDataError(message)
        logger.warning(message)
    return count


def quarantine(
    df: DataFrame, target: Location, partition: Column | None = None
) -> None:
    """Merge ``df`` into a quarantine table, deduplicating rows across runs."""
    StoredTable(target, partition).merge(df, DataFrame.distinct)
