"""Blood glucose classes (mg/dL), by measurement type.

All rules test the raw measurement type: a padded or re-cased type such as
' Fasting ' is not recognised, even though the staged output shows it cleaned.
"""

from pyspark.sql import Column

from .common import between, flag, ladder

# The four recognised measurement types, and those that are not fasting.
MEASUREMENT_TYPES = ("fasting", "random", "post_meal", "oral_glucose_tolerance")
NON_FASTING = ("random", "post_meal", "oral_glucose_tolerance")
# Non-fasting types whose high values indicate diabetes (post-meal does not).
DIAGNOSTIC_NON_FASTING = ("random", "oral_glucose_tolerance")


def glucose_category(g: Column, t: Column) -> Column:
    fasting = ladder((g < 70, "Hypoglycemia"), (between(g, 70, 99), "Normal"),
                     (between(g, 100, 125), "Prediabetes"), (g >= 126, "Diabetes"))
    diagnostic = ladder((g < 70, "Hypoglycemia"), (g < 140, "Normal"),
                        (between(g, 140, 199), "Prediabetes"), (g >= 200, "Diabetes"))
    post_meal = ladder((g < 70, "Hypoglycemia"), (g < 140, "Normal"),
                       (between(g, 140, 199), "Elevated"), (g >= 200, "High"))
    return ladder(
        (t == "fasting", fasting),
        (t.isin(*DIAGNOSTIC_NON_FASTING), diagnostic),
        (t == "post_meal", post_meal),
    )


def glucose_risk_level(g: Column, t: Column) -> Column:
    fasting = t == "fasting"
    non_fasting = t.isin(*NON_FASTING)
    return ladder(
        (g < 54, "Critical Low"),
        (g < 70, "Low"),
        (fasting & between(g, 70, 99), "Normal"),
        (fasting & between(g, 100, 125), "Moderate"),
        (fasting & (g >= 126), "High"),
        (non_fasting & (g < 140), "Normal"),
        (non_fasting & between(g, 140, 199), "Moderate"),
        (non_fasting & (g >= 200), "High"),
        (g > 400, "Critical High"),
    )


def glucose_in_normal_range(g: Column, t: Column) -> Column:
    return flag(((t == "fasting") & between(g, 70, 99)) | (t.isin(*NON_FASTING) & (g < 140)))


def indicates_diabetes(g: Column, t: Column) -> Column:
    return flag(((t == "fasting") & (g >= 126)) | (t.isin(*DIAGNOSTIC_NON_FASTING) & (g >= 200)))


def indicates_prediabetes(g: Column, t: Column) -> Column:
    return flag(((t == "fasting") & between(g, 100, 125))
                | (t.isin(*DIAGNOSTIC_NON_FASTING) & between(g, 140, 199)))


def glucose_quality_flag(g: Column, t: Column) -> Column:
    return flag((g < 20) | (g > 600) | ~t.isin(*MEASUREMENT_TYPES))
