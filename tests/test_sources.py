"""Reading tables with declared schemas, from Parquet and from a CSV export."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import data_root
from tidewater.sources import SCHEMAS, read_table


def test_parquet_tables_match_declared_schemas(spark):
    base = os.path.join(data_root(), "sf0.001")
    for name, schema in SCHEMAS.items():
        df = read_table(spark, base, name)
        assert df.schema == schema
        assert df.limit(1).count() == 1


def test_csv_with_quoted_commas(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-csv-")
    # Made-up locality rows with an apostrophe and a quoted comma.
    with open(os.path.join(folder, "neighbourhoods.csv"), "w") as fh:
        fh.write('neigh_id,neighbourhood_group,neighbourhood\n1,North,"Bay, East"\n2,South,Hell\'s Kitchen\n')
    rows = read_table(spark, folder, "neighbourhoods", fmt="csv").orderBy("neigh_id").collect()
    assert [r.neighbourhood for r in rows] == ["Bay, East", "Hell's Kitchen"]
