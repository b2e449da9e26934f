"""Tests for lossless reads of CSV files not written by Spark. The malformed data is synthetic."""

import pandas as pd
import pytest
from shelfcast.sources.csv_tables import read_records
from shelfcast.sources.extracts import Extracts
from shelfcast.sources.files import Location
from shelfcast.sources.schemas import SALES
from tests import shops

HEADER = ",".join(SALES.columns)


@pytest.fixture(scope="module")
def exported_shop(spark, tiny_shop, tmp_path_factory) -> str:
    """Export tiny_shop to CSV via pandas, with counts like ``5.0`` and a two-line note per row."""
    export_dir = tmp_path_factory.mktemp("exported")
    for table in Extracts.read(spark, tiny_shop).tables():
        pdf = pd.read_parquet(f"{tiny_shop}/{table.name}.parquet")
        pdf = pdf.astype(dict.fromkeys(pdf.select_dtypes("integer"), float))
        pdf.insert(1, "note", 'gift\n"wrap", \\')
        pdf.to_csv(export_dir / f"{table.name}.csv", index=False)
    return str(export_dir)


@pytest.mark.parametrize("markers", [{}, {"_SUCCESS": []}])
def test_only_files_with_quoted_newlines_are_unsplittable(
    spark, tmp_path, configure, markers
):
    lines = ["n,text", *(f'{n},"a, ""b"""' for n in range(500)), '500,5" nail']
    files = {
        "plain [1]+ %20.csv": lines,
        "broken.csv": ["n,text", '501,"a', '502,b"'],
        **markers,
    }
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    records_df = read_records(Location(spark, shops.write_files(tmp_path, files)))
    assert records_df.rdd.getNumPartitions() == 9
    texts = {int(row.n): row.text for row in records_df.collect()}
    assert texts == dict.fromkeys(range(500), 'a, "b"') | {
        500: '5" nail',
        501: "a\n502,b",
    }
