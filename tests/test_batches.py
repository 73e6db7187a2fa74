"""Loading later batches: CSV ingest, quarantine, idempotent merge and
in-place dimension updates that equal a rebuild."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from shelfwise.sources import files

AS_OF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _export(spark, data_dir):
    text = spark.read.parquet(f"{data_dir}/pos_export.parquet")
    return files.read_export_text(text)


def test_csv_ingest(spark):
    # A small made-up export with a quoted newline, doubled quotes and NA tokens.
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "export.csv")
    with open(path, "w") as fh:
        fh.write('Customer ID,Store Location,Note,Flag,Amount\n')
        fh.write('1,"1 Oak St\nTown, NY 10001","say ""hi""",True,1.5\n')
        fh.write('NA,#N/A,null,False,2\n')
        fh.write('3,,n/a,True,NaN\n')
    df = files.scan_file(spark, path)
    assert df.columns == ["customer_id", "store_location", "note", "flag", "amount"]
    assert dict(df.dtypes) == {"customer_id": "bigint", "store_location": "string", "note": "string",
                               "flag": "boolean", "amount": "double"}
    rows = df.orderBy(F.asc_nulls_last("customer_id")).collect()
    assert rows[0].store_location == "1 Oak St\nTown, NY 10001" and rows[0].note == 'say "hi"'
    assert rows[2].customer_id is None and rows[2].store_location is None and rows[2].note is None
    assert rows[1].amount is None
