"""Exports read back as exactly the rows written, for every format."""

import datetime as dt
import os
from collections import Counter

import pytest

from tests.helpers import d, raw, ts
from vitalframe.plans.ingest import export_tables
from vitalframe.schemas import SOURCE_TABLES
from vitalframe.sources.files import FORMATS, read_export
from vitalframe.sources.tables import read_table


def odd_customers(spark):
    # made-up patients whose text exercises quoting, white space, NULL and non-ASCII text
    return raw(spark, "customers", [
        {"customer_id": 1, "first_name": " pad ", "last_name": "O'Neil, \"Jr\"",
         "email": "", "date_of_birth": dt.date(1890, 1, 1), "gender": None,
         "created_at": ts("2020-01-01 00:00:00.000001"), "updated_at": None},
        {"customer_id": 2, "first_name": None, "last_name": "line\nbreak\tand tab",
         "email": "　wide space　", "date_of_birth": None, "gender": "",
         "created_at": ts("2024-02-29 23:59:59.999999"), "updated_at": ts("2025-01-01 00:00:00")},
        {"customer_id": 2, "first_name": None, "last_name": "line\nbreak\tand tab",
         "email": "　wide space　", "date_of_birth": None, "gender": "",
         "created_at": ts("2024-02-29 23:59:59.999999"), "updated_at": ts("2025-01-01 00:00:00")},
        {"customer_id": 3, "first_name": "İlkay ß 東京", "last_name": "x" * 5000, "email": "\\back\\",
         "date_of_birth": dt.date(2030, 12, 31), "gender": "Female",
         "created_at": None, "updated_at": ts("1999-12-31 23:59:59")},
    ])


def checkups(spark):
    return raw(spark, "medical_checkups", [
        {"checkup_id": 1, "customer_id": None, "checkup_date": ts("2020-01-01 00:00:00"),
         "height_cm": d("170.50"), "weight_kg": d("0.00"), "notes": ", \" ,"},
        {"checkup_id": 2, "customer_id": 5, "height_cm": None, "weight_kg": d("9999.99"), "notes": ""},
    ])


@pytest.mark.parametrize("fmt", FORMATS)
def test_round_trip(spark, workdir, fmt):
    tables = {"customers": odd_customers(spark), "medical_checkups": checkups(spark)}
    written = export_tables(tables, workdir, fmt, load_id="load-1")
    assert {w["table_name"]: w["rows_written"] for w in written} == {"customers": 4, "medical_checkups": 2}
    for w in written:
        back = read_export(spark, w["path"], fmt, SOURCE_TABLES[w["table_name"]].schema)
        assert Counter(tuple(r) for r in back.collect()) == \
            Counter(tuple(r) for r in tables[w["table_name"]].collect())


@pytest.mark.parametrize("fmt", FORMATS)
def test_second_load_keeps_first(spark, workdir, fmt):
    tables = {"medical_checkups": checkups(spark)}
    export_tables(tables, workdir, fmt, load_id="load-1")
    export_tables(tables, workdir, fmt, load_id="load-2")
    assert sorted(os.listdir(os.path.join(workdir, "medical_checkups"))) == ["load-1", "load-2"]


def test_real_tables_round_trip_csv(spark, workdir, odd_dir):
    name = "customers"
    df = read_table(spark, odd_dir, name)
    written = export_tables({name: df}, workdir, "csv")
    back = read_export(spark, written[0]["path"], "csv", SOURCE_TABLES[name].schema)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())
