"""CSV upload ingestion: suffix rule, table names, quoting, blank cells and header-only files."""

from __future__ import annotations

import os
import tempfile

from ledgerflow.sources.csv_uploads import ingest_csv, table_name_for


def test_table_names():
    assert table_name_for("POLICY Rates.csv") == "dataset_policy_rates"
    assert table_name_for("gas.daily.v2.csv") == "dataset_gas"


def test_ingest_folder(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-uploads-")
    files = {
        # Made-up upload contents for the test.
        "My Rates.csv": 'day,rate,note\n2024-01-01,1.5,"a, b"\n2024-01-02,,ünï\n',
        "only header.csv": "x,y\n",
        "Upper.CSV": "x\n1\n",
        "notes.txt": "not a table\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    out = tempfile.mkdtemp(prefix="ledgerflow-tables-")
    done = {t.table_name: t for t in ingest_csv(spark, folder, out)}
    assert set(done) == {"dataset_my_rates", "dataset_only_header"}
    rates = done["dataset_my_rates"]
    assert rates.row_count == 2 and rates.column_names == ["day", "rate", "note"]
    stored = spark.read.parquet(rates.path).orderBy("day").collect()
    assert stored[0].note == "a, b" and stored[1].rate is None and stored[1].note == "ünï"
    assert done["dataset_only_header"].row_count == 0 and done["dataset_only_header"].column_names == ["x", "y"]
    assert ingest_csv(spark, tempfile.mkdtemp(), out) == []


def test_quotes_odd_names_and_repeated_headers(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-uploads-")
    # Made-up upload contents for the test.
    files = {"quotes.csv": 'note,n\n"say ""hi"", ok",2\n', "_hidden.csv": "a\n1\n", "r[1].csv": "a\n1\n", "twice.csv": "day,day,\n1,2,3\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    done = {t.file_name: t for t in ingest_csv(spark, folder, tempfile.mkdtemp(prefix="ledgerflow-tables-"))}
    assert {n: t.row_count for n, t in done.items()} == dict.fromkeys(files, 1)
    assert tuple(spark.read.parquet(done["quotes.csv"].path).first()) == ('say "hi", ok', 2)
    assert done["twice.csv"].column_names == ["day", "day", ""]
