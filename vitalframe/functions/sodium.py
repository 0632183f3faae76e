"""Serum sodium classes (mEq/L); the normal range is 135 to 145."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import between, flag, ladder

# Test types that count as recognised; any other non-NULL raw value is flagged.
TEST_TYPES = ("Standard", "Basic Metabolic Panel", "Comprehensive Metabolic Panel",
              "Electrolyte Panel")

CAUSES_LOW = ("Possible causes: Excessive water intake, SIADH, heart failure, "
              "kidney disease, medications")
CAUSES_HIGH = ("Possible causes: Dehydration, excessive salt intake, diabetes insipidus, "
               "kidney disease")


def sodium_category(n: Column) -> Column:
    return ladder((n < 135, "Hyponatremia"), (between(n, 135, 145), "Normal"),
                  (n > 145, "Hypernatremia"))


def severity_category(n: Column) -> Column:
    return ladder(
        (n < 125, "Severe Hyponatremia"),
        (between(n, 125, 134), "Mild-Moderate Hyponatremia"),
        (between(n, 135, 145), "Normal"),
        (between(n, 146, 160), "Mild-Moderate Hypernatremia"),
        (n > 160, "Severe Hypernatremia"),
    )


def clinical_risk_level(n: Column) -> Column:
    return ladder(
        ((n < 120) | (n > 170), "Critical"),
        ((n < 125) | (n > 160), "High"),
        ((n < 130) | (n > 150), "Moderate"),
        (between(n, 130, 150), "Low"),
    )


def sodium_in_normal_range(n: Column) -> Column:
    return flag(between(n, 135, 145))


def deviation_from_normal(n: Column) -> Column:
    return (F.when(n < 135, F.lit(135) - n).when(n > 145, n - F.lit(145))
            .otherwise(F.lit(0)).cast("decimal(7,2)"))


def treatment_urgency(n: Column) -> Column:
    return ladder(
        ((n < 120) | (n > 170), "Immediate Emergency Care"),
        ((n < 125) | (n > 160), "Urgent Medical Attention"),
        (n < 130, "Prompt Medical Evaluation"),
        (n > 150, "Medical Evaluation Recommended"),
        (between(n, 135, 145), "Routine Monitoring"),
        default="Medical Review Recommended",
    )


def potential_causes(n: Column) -> Column:
    return ladder((n < 135, CAUSES_LOW), (n > 145, CAUSES_HIGH), default="Normal sodium balance")


def monitoring_recommendation(n: Column) -> Column:
    return ladder(
        ((n < 125) | (n > 160), "Monitor every 2-4 hours until stable"),
        ((n < 130) | (n > 150), "Monitor daily until normalized"),
        (between(n, 130, 134) | between(n, 146, 150), "Monitor every 2-3 days"),
        (between(n, 135, 145), "Routine monitoring as per schedule"),
        default="Consult healthcare provider for monitoring frequency",
    )


def sodium_quality_flag(n: Column, raw_test_type: Column) -> Column:
    return flag(~between(n, 100, 200)
                | (raw_test_type.isNotNull() & ~raw_test_type.isin(*TEST_TYPES)))


def distance_from_optimal(n: Column) -> Column:
    return F.abs(n - F.lit(140)).cast("decimal(7,2)")


def normal_range_percentile(n: Column) -> Column:
    """Linear position inside 135..145 on a 0-100 scale; NULL outside the range."""
    return F.when(between(n, 135, 145), ((n - F.lit(135)) * F.lit(10)).cast("decimal(5,2)"))
