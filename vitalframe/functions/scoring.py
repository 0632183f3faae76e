"""Patient-level engagement, lifetime risk categories and the weighted current score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import dec, ladder


def engagement_status(latest_visit: Column, as_of: Column) -> Column:
    def since(months: int) -> Column:
        return latest_visit >= F.add_months(as_of, -months).cast("timestamp_ntz")

    return ladder(
        (latest_visit.isNull(), "Never"),
        (since(3), "Recent"),
        (since(6), "Moderate"),
        (since(12), "Overdue"),
        default="Inactive",
    )


def lifetime_risk_category(total_flags: Column) -> Column:
    return ladder((total_flags == 0, "Low Risk"), ((total_flags >= 1) & (total_flags <= 2), "Moderate Risk"),
                  default="High Risk")


def _score(level: Column, mapping: dict[str, int]) -> Column:
    return ladder(*[(level == k, v) for k, v in mapping.items()], default=0).cast("int")


def bmi_risk_score(health_risk: Column) -> Column:
    return _score(health_risk, {"Moderate": 1, "High": 2})


def bp_risk_score(bp_risk: Column) -> Column:
    return _score(bp_risk, {"Moderate": 1, "High": 2, "Critical": 3})


def glucose_risk_score(glucose_risk: Column) -> Column:
    return _score(glucose_risk, {"Moderate": 1, "High": 2, "Critical High": 3, "Critical Low": 3})


def cholesterol_risk_score(cv_risk: Column) -> Column:
    return _score(cv_risk, {"Moderate": 1, "High": 2, "Very High": 3})


def sodium_risk_score(sodium_risk: Column) -> Column:
    return _score(sodium_risk, {"Moderate": 1, "High": 2, "Critical": 3})


# Component weights of the composite score (they sum to one).
SCORE_WEIGHTS = {"bmi": "0.15", "bp": "0.25", "glucose": "0.25", "cholesterol": "0.25",
                 "sodium": "0.10"}


def composite_risk_score(bmi: Column, bp: Column, glucose: Column, cholesterol: Column,
                         sodium: Column) -> Column:
    """Exact decimal weighted sum of the five component scores, to two places."""
    parts = {"bmi": bmi, "bp": bp, "glucose": glucose, "cholesterol": cholesterol, "sodium": sodium}
    total = None
    for name, weight in SCORE_WEIGHTS.items():
        term = dec(weight) * parts[name]
        total = term if total is None else total + term
    return F.round(total, 2).cast("decimal(5,2)")


def current_risk_category(score: Column) -> Column:
    return ladder((score < 0.5, "Low Risk"), (score < 1.5, "Moderate Risk"),
                  (score < 2.5, "High Risk"), default="Critical Risk")


def care_priority(score: Column) -> Column:
    return ladder((score >= 2.5, "Immediate Care"), (score >= 1.5, "Priority Care"),
                  (score >= 0.5, "Standard Care"), default="Routine Care")


def primary_clinical_recommendation(diabetes: Column, prediabetes: Column, bp_risk: Column,
                                    cv_risk: Column, sodium_risk: Column,
                                    bmi_risk: Column) -> Column:
    """Fixed-order advice: the first matching condition wins, not the most severe."""
    return ladder(
        (diabetes, "Diabetes Management Required"),
        (prediabetes, "Prediabetes Monitoring Required"),
        (bp_risk.isin("High", "Critical"), "Hypertension Management Required"),
        (cv_risk.isin("High", "Very High"), "Cholesterol Management Required"),
        (sodium_risk.isin("High", "Critical"), "Electrolyte Management Required"),
        (bmi_risk == "High", "Weight Management Recommended"),
        default="Continue Routine Monitoring",
    )
