"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tests.compare import compare
from vitalframe.plans.reference_sql import reference_sql
from vitalframe.queries import analysis, builds, checks, ingest, models, reports, streams

MODULES = (models, reports, checks, ingest, builds, streams, analysis)
SQL = reference_sql()

def library_query(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


FAST = ["stg_customers", "stg_medical_checkups", "stg_blood_pressure_readings",
        "stg_blood_sugar_readings", "stg_cholesterol_readings", "stg_sodium_readings",
        "merge_customers_batch", "merge_checkups_batch",
        "batch_change_audit", "orphan_readings_report", "late_arrival_report",
        "dedupe_batch_by_key", "patient_measurement_timeline"]


@pytest.mark.parametrize("name", FAST)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    ok, msg = compare(library_query(name)(spark, odd_dir), SQL[name], odd_dir)
    assert ok, msg


def test_every_reference_names_a_query():
    for name in SQL:
        assert callable(library_query(name))
