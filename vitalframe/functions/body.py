"""Body-mass index and its classes.

Classes use the unrounded double BMI; the bands have gaps (24.9 to 25.0 and so
on) that fall to ``Unknown``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import between, ladder, to_decimal_2


def bmi_value(height_cm: Column, weight_kg: Column) -> Column:
    """Unrounded BMI in double precision from the raw measures."""
    return weight_kg.cast("double") / F.pow(height_cm.cast("double") / F.lit(100.0), F.lit(2.0))


def bmi_decimal(b: Column) -> Column:
    return to_decimal_2(b, 5)


def bmi_category(b: Column) -> Column:
    return ladder(
        (b < 18.5, "Underweight"),
        (between(b, 18.5, 24.9), "Normal weight"),
        (between(b, 25.0, 29.9), "Overweight"),
        (between(b, 30.0, 34.9), "Obesity Class I"),
        (between(b, 35.0, 39.9), "Obesity Class II"),
        (b >= 40, "Obesity Class III"),
    )


def health_risk_level(b: Column) -> Column:
    return ladder(
        (b < 18.5, "High"),
        (between(b, 18.5, 24.9), "Low"),
        (between(b, 25.0, 29.9), "Moderate"),
        (b >= 30, "High"),
    )


def average_bmi_category(mean_bmi: Column) -> Column:
    return ladder(
        (mean_bmi < 18.5, "Underweight"),
        (between(mean_bmi, 18.5, 24.9), "Normal weight"),
        (between(mean_bmi, 25.0, 29.9), "Overweight"),
        (mean_bmi >= 30, "Obese"),
    )
