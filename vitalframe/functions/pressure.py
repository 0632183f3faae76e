"""Blood pressure and heart-rate classes (mmHg, beats per minute)."""

from pyspark.sql import Column

from .common import between, flag, ladder


def _stage_conditions(s: Column, d: Column):
    return [
        (s < 120) & (d < 80),
        between(s, 120, 129) & (d < 80),
        between(s, 130, 139) | between(d, 80, 89),
        between(s, 140, 179) | between(d, 90, 119),
        (s >= 180) | (d >= 120),
    ]


BP_CATEGORIES = ("Normal", "Elevated", "High Blood Pressure Stage 1",
                 "High Blood Pressure Stage 2", "Hypertensive Crisis")
BP_RISK_LEVELS = ("Low", "Low-Moderate", "Moderate", "High", "Critical")


def bp_category(s: Column, d: Column) -> Column:
    """Pressure stage; the first matching (milder) stage wins, so 185/85 is Stage 1."""
    return ladder(*zip(_stage_conditions(s, d), BP_CATEGORIES))


def bp_risk_level(s: Column, d: Column) -> Column:
    return ladder(*zip(_stage_conditions(s, d), BP_RISK_LEVELS))


def heart_rate_category(h: Column) -> Column:
    return ladder((h < 60, "Bradycardia"), (between(h, 60, 100), "Normal"), (h > 100, "Tachycardia"))


def overall_cardiovascular_risk(s: Column, d: Column, h: Column) -> Column:
    return ladder(
        ((s >= 180) | (d >= 120) | (h > 120), "Critical"),
        ((s >= 140) | (d >= 90) | (h < 50) | (h > 110), "High"),
        ((s >= 130) | (d >= 80) | (h < 55) | (h > 105), "Moderate"),
        (((s >= 120) & (d < 80)) | (h < 60) | (h > 100), "Low-Moderate"),
        ((s < 120) & (d < 80) & between(h, 60, 100), "Low"),
    )


def pressure_quality_flag(s: Column, d: Column, h: Column) -> Column:
    """Implausible readings: swapped or out-of-range pressures or heart rate."""
    return flag((s <= d) | (s > 300) | (d > 200) | (s < 70) | (d < 40) | (h < 30) | (h > 250))
