"""Record linkage and predictive modelling jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..plans import analysis
from ..sources.tables import read_table
from .models import staging

log = logging.getLogger(__name__)


def duplicate_patient_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient records linked transitively by shared email or name and birth date."""
    return analysis.duplicate_patient_groups(read_table(spark, source_dir, "customers"))


def diabetes_indicator_model(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Fit a diabetes-indicator model on screened patients and score every patient."""
    scores, metrics = analysis.diabetes_indicator_model(staging(spark, source_dir, as_of))
    log.info("diabetes indicator model held-out metrics: %s", metrics)
    return scores
