"""Jobs on a warehouse that lives on between runs, against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.helpers import raw
from vitalframe.plans import ingest, marts
from vitalframe.plans.history import yearly_risk_history
from vitalframe.plans.staging import Staging
from vitalframe.queries import models
from vitalframe.queries import ingest as jobs
from vitalframe.schemas import CUSTOMERS, READING_TABLES, SOURCE_TABLES
from vitalframe.sources.tables import SourceTables, read_table


def low(*values):
    """Sort key with None before everything else."""
    return tuple((v is not None, v) for v in values)


def state(store):
    return {t: Counter(map(tuple, store.read(t).collect())) for t in SOURCE_TABLES}


def plain_versions(rows):
    """Columns: the eight of the table, version, valid_to, is_current."""
    by_key, out = defaultdict(set), []
    for r in rows:
        by_key[r[0]].add(tuple(r))
    for versions in by_key.values():
        ordered = sorted(versions, key=lambda r: low(r[7], *r[1:7]))
        for i, r in enumerate(ordered):
            last = i + 1 == len(ordered)
            out.append((*r, i + 1, None if last else ordered[i + 1][7], last))
    return Counter(out)


def test_version_history(spark, odd_dir, sf001, workdir):
    for i, folder in enumerate((odd_dir, sf001)):
        got = jobs.patient_version_history(spark, folder, warehouse=f"{workdir}/{i}")
        rows = [r for t in ("customers", "customers_batch") for r in read_table(spark, folder, t).collect()]
        columns = [*CUSTOMERS.columns, "version", "valid_to", "is_current"]
        assert Counter(map(tuple, got.select(*columns).collect())) == plain_versions(rows)


def test_yearly_risk_is_that_of_the_rows_seen_by_then(spark, sf001, odd_dir):
    for folder, years in ((sf001, (2015, 2024)), (odd_dir, (2019,))):
        source, rows = SourceTables(spark, folder), models.yearly_risk_history(spark, folder).collect()
        for year in years:
            end = f"TIMESTAMP_NTZ '{year + 1}-01-01'"
            seen = {"customers": source["customers"], "medical_checkups": source["medical_checkups"].where(f"checkup_date < {end}"),
                    **{t: source[t].where(f"measurement_time < {end}") for t in READING_TABLES}}
            want = {r.customer_id: (r.composite_risk_score, r.overall_risk_category)
                    for r in marts.clinical_risk_profile(Staging(seen)).where("latest_checkup_date is not null").collect()}
            assert {r.customer_id: (r.composite_risk_score, r.overall_risk_category) for r in rows
                    if r.snapshot_date == dt.date(year, 12, 31)} == want
        scores = {(r.customer_id, r.snapshot_date.year): r.composite_risk_score for r in rows}
        assert len(scores) == len(rows)
        assert all(r.score_change == (scores[k] - scores[k[0], k[1] - 1] if (k[0], k[1] - 1) in scores else None)
                   for r in rows for k in [(r.customer_id, r.snapshot_date.year)])


def test_yearly_risk_reads_each_table_once(spark, sf001):
    plan = yearly_risk_history(models.staging(spark, sf001), 2015, 2024)._jdf.queryExecution().executedPlan().toString()
    assert all(plan.count(f"{t}.parquet") == 1 for t in READING_TABLES)


def test_options_apply_to_their_table_only(spark, sf001, workdir):
    options = {"customers": ingest.ExtractOptions("customer_id > 100", ["customer_id desc"], 7), "users": ingest.ExtractOptions("1 = 0")}
    got = {r.table_name: tuple(r)[1:] for r in jobs.extract_with_table_options(spark, sf001, options, workdir).collect()}
    keys = sorted(r.customer_id for r in read_table(spark, sf001, "customers").collect())
    assert got.pop("customers") == (7, keys[-1], keys[-7])
    assert {t: n for t, (n, *_) in got.items()} == {t: read_table(spark, sf001, t).count() for t in got}
