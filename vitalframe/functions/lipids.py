"""Lipid panel classes (mg/dL), ratios and treatment advice."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import between, flag, ladder, to_decimal_2


def total_cholesterol_category(tc: Column) -> Column:
    return ladder((tc < 200, "Desirable"), (between(tc, 200, 239), "Borderline High"),
                  (tc >= 240, "High"))


def ldl_cholesterol_category(ldl: Column) -> Column:
    return ladder((ldl < 100, "Optimal"), (between(ldl, 100, 129), "Near Optimal"),
                  (between(ldl, 130, 159), "Borderline High"), (between(ldl, 160, 189), "High"),
                  (ldl >= 190, "Very High"))


def hdl_cholesterol_category(hdl: Column) -> Column:
    return ladder((hdl < 40, "Low"), (between(hdl, 40, 59), "Moderate"), (hdl >= 60, "High"))


def triglycerides_category(tg: Column) -> Column:
    return ladder((tg < 150, "Normal"), (between(tg, 150, 199), "Borderline High"),
                  (between(tg, 200, 499), "High"), (tg >= 500, "Very High"))


def cardiovascular_risk_level(ldl: Column, hdl: Column, tg: Column) -> Column:
    return ladder(
        ((ldl >= 190) | (tg >= 500), "Very High"),
        ((ldl >= 160) | ((hdl < 40) & (tg >= 200)), "High"),
        ((ldl >= 130) | (hdl < 40) | (tg >= 150), "Moderate"),
        ((ldl < 100) & (hdl >= 60) & (tg < 150), "Low"),
        default="Moderate",
    )


def metabolic_syndrome_indicator(hdl: Column, tg: Column) -> Column:
    return flag((hdl < 40) & (tg >= 150))


def _quotient(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def lipid_ratio(num: Column, hdl: Column) -> Column:
    """num / HDL as a two-place decimal; NULL unless HDL is positive."""
    return F.when(hdl > 0, to_decimal_2(_quotient(num, hdl), 5))


def ratio_risk_category(tc: Column, hdl: Column) -> Column:
    r = _quotient(tc, hdl)
    return F.when(hdl > 0, ladder((r < 3.5, "Low Risk"), (between(r, 3.5, 5.0), "Moderate Risk"),
                                  (r > 5.0, "High Risk"))).otherwise(F.lit("Unknown"))


def treatment_recommendation(ldl: Column, hdl: Column, tg: Column) -> Column:
    return ladder(
        (ldl >= 190, "Statin Recommended"),
        ((ldl >= 160) & (hdl < 40), "Consider Statin + Lifestyle"),
        ((ldl >= 130) | (tg >= 200), "Lifestyle Changes"),
        ((ldl < 100) & (hdl >= 60) & (tg < 150), "Continue Current Approach"),
        default="Monitor",
    )


def lipid_quality_flag(tc: Column, ldl: Column, hdl: Column, tg: Column) -> Column:
    return flag(~between(tc, 100, 500) | ~between(ldl, 40, 400) | ~between(hdl, 20, 150)
                | ~between(tg, 30, 2000) | (ldl + hdl > tc))


def fasting_status(hours: Column) -> Column:
    return ladder(
        (hours.isNull(), "Unknown Fasting Status"),
        (hours >= 9, "Adequate Fasting"),
        (hours >= 6, "Minimal Fasting"),
        (hours < 6, "Insufficient Fasting"),
    )
