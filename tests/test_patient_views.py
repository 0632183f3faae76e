"""Per-patient views and the reports over both marts, worked out again in plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from vitalframe.plans import marts
from vitalframe.queries import models, reports
from vitalframe.schemas import READING_TABLES

AS_OF = dt.date(2024, 12, 31)
FLAGS = {
    "bp_risk_flags": ("blood_pressure_readings", {
        "has_hypertension_risk": lambda r: r.bp_risk_level in ("High", "Critical"),
        "has_high_cardiovascular_risk": lambda r: r.overall_cardiovascular_risk in ("High", "Critical")}),
    "glucose_risk_flags": ("blood_sugar_readings", {
        "has_diabetes_indicators": lambda r: r.indicates_diabetes, "has_prediabetes_indicators": lambda r: r.indicates_prediabetes}),
    "cholesterol_risk_flags": ("cholesterol_readings", {
        "has_high_cholesterol_risk": lambda r: r.cardiovascular_risk_level in ("High", "Very High")}),
}
LATEST = dict(zip(READING_TABLES, ("latest_bp_readings", "latest_glucose_readings", "latest_cholesterol_readings",
                                   "latest_sodium_readings"), strict=True))


class Clinic:
    """Staged rows and both marts of one folder, read once."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        stg = models.staging(spark, folder, AS_OF)
        self.patients = stg.customers.collect()
        self.visits = {v.checkup_id: v for v in stg.checkups.collect()}
        self.readings = {t: stg[f"stg_{t}"].collect() for t in READING_TABLES}
        self.history = marts.dim_customers(stg, as_of=AS_OF).collect()
        self.profile = marts.clinical_risk_profile(stg).collect()

    def latest(self, table):
        """Per patient, the reading of the latest visit (undated ones first), then of the greatest id."""
        best = {}
        for r in self.readings[table]:
            v = self.visits.get(r.checkup_id)
            if v and v.customer_id is not None:
                rank = (v.checkup_date is not None, v.checkup_date, r.reading_id)
                if v.customer_id not in best or rank > best[v.customer_id][0]:
                    best[v.customer_id] = rank, r, v
        return {k: (r, v) for k, (_, r, v) in best.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clinic(request, spark, data_root):
    return Clinic(spark, f"{data_root}/{request.param}")


def same(df, want):
    rows = [tuple(r) for r in df.collect()]
    assert Counter(rows) == Counter(want) and rows


@pytest.mark.parametrize("name", FLAGS)
def test_lifetime_flags(clinic, name):
    table, conditions = FLAGS[name]
    want = {v.customer_id: dict.fromkeys(conditions, 0) for v in clinic.visits.values()}
    for r in clinic.readings[table]:
        if r.checkup_id in clinic.visits:
            for flag, holds in conditions.items():
                want[clinic.visits[r.checkup_id].customer_id][flag] |= bool(holds(r))
    same(getattr(models, name)(clinic.spark, clinic.folder), [(k, *map(int, f.values())) for k, f in want.items()])


@pytest.mark.parametrize("table", READING_TABLES)
def test_latest_readings(clinic, table):
    got = getattr(models, LATEST[table])(clinic.spark, clinic.folder)
    same(got, [(k, r.reading_id, r.checkup_id, v.checkup_date, *[r[c] for c in got.columns[4:]])
               for k, (r, v) in clinic.latest(table).items()])


def test_checkup_views(clinic):
    own = defaultdict(list)
    for v in clinic.visits.values():
        own[v.customer_id].append(v)
    metrics = {k: (len(vs), min((v.checkup_date for v in vs if v.checkup_date), default=None),
                   max((v.checkup_date for v in vs if v.checkup_date), default=None),
                   float(sum(Fraction(v.bmi) for v in vs) / len(vs)), int(any(v.health_risk_level == "High" for v in vs)))
               for k, vs in own.items()}
    same(models.checkup_metrics(clinic.spark, clinic.folder), [(k, *m) for k, m in metrics.items()])
    last = [max(vs, key=lambda v: (v.checkup_date is not None, v.checkup_date, v.checkup_id)) for k, vs in own.items() if k is not None]
    got = models.latest_checkups(clinic.spark, clinic.folder)
    same(got, [tuple(v[c] for c in got.columns) for v in last])


def test_views_of_the_latest_reading(clinic):
    pressure, lipids = clinic.latest("blood_pressure_readings"), clinic.latest("cholesterol_readings")
    classes = {k: (r.bp_category, r.bp_risk_level) for k, (r, _) in pressure.items()}
    same(models.latest_bp_category(clinic.spark, clinic.folder, AS_OF),
         [(p.customer_id, p.age_group, *classes.get(p.customer_id, (None, None))) for p in clinic.patients])
    ages = {p.customer_id: p.age_group for p in clinic.patients}
    same(reports.statin_candidates(clinic.spark, clinic.folder, AS_OF),
         [(k, ages.get(k), r.reading_id, v.checkup_date, r.ldl_cholesterol, r.cardiovascular_risk_level)
          for k, (r, v) in lipids.items() if r.treatment_recommendation == "Statin Recommended"])


def test_reports_of_the_risk_profile(clinic):
    same(reports.risk_category_distribution(clinic.spark, clinic.folder, AS_OF),
         [(*k, n) for k, n in Counter((p.overall_risk_category, p.care_priority) for p in clinic.profile).items()])
    worst = sorted(clinic.profile, key=lambda p: (-p.composite_risk_score, p.customer_id))[:100]
    same(reports.high_risk_worklist(clinic.spark, clinic.folder, AS_OF),
         [(i + 1, p.customer_id, p.composite_risk_score, p.care_priority, p.primary_clinical_recommendation) for i, p in enumerate(worst)])


def groups(rows, *columns):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[c] for c in columns)].append(r)
    return out.items()


def test_reports_of_the_lifetime_history(clinic):
    same(reports.age_gender_risk_summary(clinic.spark, clinic.folder, AS_OF),
         [(*k, len(g), sum(p.total_risk_flags for p in g) / len(g), sum(p.overall_risk_category == "High Risk" for p in g),
           sum(p.engagement_status == "Never" for p in g)) for k, g in groups(clinic.history, "age_group", "gender")])
    same(reports.engagement_status_counts(clinic.spark, clinic.folder, AS_OF),
         [(*k, len(g), sum(p.total_checkups for p in g) / len(g)) for k, g in groups(clinic.history, "engagement_status")])
    screened = {clinic.visits[r.checkup_id].customer_id for r in clinic.readings["blood_sugar_readings"] if r.checkup_id in clinic.visits}
    same(reports.diabetes_screening_summary(clinic.spark, clinic.folder, AS_OF),
         [(*k, len(g), *[sum(map(f, g)) for f in (
             lambda p: p.has_diabetes_indicators, lambda p: p.has_prediabetes_indicators,
             lambda p: p.has_diabetes_indicators and p.has_prediabetes_indicators, lambda p: p.customer_id in screened)])
          for k, g in groups(clinic.history, "age_group")])
    got = reports.recall_worklist(clinic.spark, clinic.folder, AS_OF)
    assert sorted(map(tuple, got.collect())) == sorted(
        (p.customer_id, p.email, p.engagement_status, p.latest_checkup_date, p.total_risk_flags,
         (AS_OF.year - p.latest_checkup_date.year) * 12 + AS_OF.month - p.latest_checkup_date.month)
        for p in clinic.history if p.overall_risk_category == "High Risk" and p.engagement_status in ("Overdue", "Inactive"))
