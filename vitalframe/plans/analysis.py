"""Record linkage of patients and a diabetes-indicator model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import clean_text, unicode_lower
from ..operators.components import connected_components
from ..operators.rollup import as_flag
from ..operators.spread import spread_join
from ..session import Scratch
from .staging import Staging


def _norm(c):
    return unicode_lower(clean_text(c))


def duplicate_patient_groups(customers: DataFrame) -> DataFrame:
    """Groups of patient records that are probably one person.

    Records link when their normalised emails are equal and non-empty, or when
    normalised first name, last name and birth date are all present and equal;
    groups are the transitive closure.  One row per record in a group of two or
    more: ``customer_id``, ``group_id`` (smallest id in the group), ``group_size``.
    """
    email = _norm(F.col("email"))
    name_key = F.when(
        _norm(F.col("first_name")).isNotNull() & _norm(F.col("last_name")).isNotNull()
        & F.col("date_of_birth").isNotNull(),
        F.to_json(F.array(_norm(F.col("first_name")), _norm(F.col("last_name")),
                          F.col("date_of_birth").cast("string"))))
    keys = customers.select(
        F.col("customer_id").alias("node"),
        F.array(F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
                F.concat(F.lit("n:"), name_key)).alias("keys"))
    memberships = keys.select("node", F.explode("keys").alias("key")).where(F.col("key").isNotNull())
    comp = connected_components(memberships, "node", "key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"),
                    "group_size"))


# --- diabetes indicator model --------------------------------------------------------

FEATURES = ["mean_bmi", "mean_systolic", "mean_diastolic", "mean_total_cholesterol",
            "mean_ldl", "mean_hdl", "mean_triglycerides", "age_years"]


def visits_before_outcome(stg: Staging) -> DataFrame:
    """Dated checkups from before what the model predicts.

    For patients with diabetes indicators these are the checkups before the
    first indicator, for others those before their last visit.  A patient with
    an indicator at an undated checkup has none, as nothing is surely earlier.
    """
    indicated = stg.glucose.where("indicates_diabetes").select("checkup_id").distinct().withColumn(
        "indicated", F.lit(True))
    visits = (stg.checkups.where("customer_id is not null").select("customer_id", "checkup_id", "checkup_date", "bmi")
              .join(indicated, "checkup_id", "left").withColumn("indicated", F.coalesce("indicated", F.lit(False))))
    outcome = visits.groupBy("customer_id").agg(
        F.when(~F.bool_or(F.col("indicated") & F.col("checkup_date").isNull()), F.coalesce(
            F.min(F.when(F.col("indicated"), F.col("checkup_date"))), F.max("checkup_date"))).alias("outcome_date"))
    return spread_join(visits, outcome, "customer_id", ["checkup_id"]).where("checkup_date < outcome_date").select(
        "customer_id", "checkup_id", "bmi")


def _means_per_patient(readings: DataFrame, visits: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Per-patient means of reading columns, summed per checkup before the join."""
    per_checkup = readings.groupBy("checkup_id").agg(
        *[F.sum(F.col(src).cast("double")).alias(f"s_{out}") for out, src in cols.items()],
        *[F.count(src).alias(f"c_{out}") for out, src in cols.items()])
    return per_checkup.join(visits, "checkup_id").groupBy("customer_id").agg(
        *[F.try_divide(F.sum(f"s_{o}"), F.sum(f"c_{o}")).alias(o) for o in cols])


def patient_features(stg: Staging) -> DataFrame:
    """One row per staged patient: model features and the diabetes-indicator label.

    Features come from ``visits_before_outcome`` alone, so that no reading gives
    the label away.  ``screened`` marks patients with at least one staged glucose
    reading; only they carry a meaningful label.
    """
    visits = Scratch(stg.customers.sparkSession, "model-visits").save(visits_before_outcome(stg), "visits")
    bmi = visits.groupBy("customer_id").agg(F.avg(F.col("bmi").cast("double")).alias("mean_bmi"))
    bp = _means_per_patient(stg.pressure, visits, {"mean_systolic": "systolic_pressure",
                                                   "mean_diastolic": "diastolic_pressure"})
    lip = _means_per_patient(stg.cholesterol, visits, {"mean_total_cholesterol": "total_cholesterol",
                                                       "mean_ldl": "ldl_cholesterol",
                                                       "mean_hdl": "hdl_cholesterol",
                                                       "mean_triglycerides": "triglycerides"})
    outcome = (stg.glucose.groupBy("checkup_id").agg(F.max(as_flag(F.col("indicates_diabetes"))).alias("label"))
               .join(stg.checkups.select("checkup_id", "customer_id"), "checkup_id")
               .groupBy("customer_id").agg(F.max("label").alias("label"), F.lit(True).alias("screened")))
    base = stg.customers.select("customer_id", F.col("age_years").cast("double").alias("age_years"))
    return (base.join(bmi, "customer_id", "left").join(bp, "customer_id", "left")
            .join(lip, "customer_id", "left").join(outcome, "customer_id", "left")
            .select("customer_id", *FEATURES,
                    F.coalesce(F.col("screened"), F.lit(False)).alias("screened"),
                    F.coalesce(F.col("label"), F.lit(0)).cast("double").alias("label")))


def diabetes_indicator_model(stg: Staging, test_fraction: int = 5, seed: int = 7):
    """Train a logistic model of diabetes indicators and score every patient.

    Screened patients are split deterministically by a hash of their id (one
    in ``test_fraction`` held out).  Missing features are imputed with the
    training medians and standardised.  Returns ``(scores, metrics)`` where
    scores has ``customer_id, split, label, probability, prediction`` and
    metrics holds the held-out area under the ROC curve and accuracy.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Stored, as medians, fit, metrics and scores all read it.
    feats = Scratch(stg.customers.sparkSession, "model-features").save(patient_features(stg), "features")
    bucket = F.pmod(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.lit(test_fraction))
    feats = feats.withColumn(
        "split", F.when(~F.col("screened"), F.lit("unscreened"))
        .when(bucket == 0, F.lit("test")).otherwise(F.lit("train")))
    train = feats.where(F.col("split") == "train")
    # Training medians (eight numbers) fill missing features; approximate medians
    # come from mergeable quantile sketches, never from gathering a column.
    medians = train.agg(*[F.percentile_approx(c, 0.5, 10_000).alias(c) for c in FEATURES]).first()
    imputed = [f"{c}_i" for c in FEATURES]
    fill = [F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c] or 0.0))).alias(i)
            for c, i in zip(FEATURES, imputed)]
    feats = feats.select("*", *fill)
    train = feats.where(F.col("split") == "train")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    # Score with plain column arithmetic from the fitted weights (a handful of
    # numbers): no model object travels with the tasks.
    scaler, lr = model.stages[1], model.stages[2]
    logit = F.lit(float(lr.intercept))
    for name, mean, std, w in zip(imputed, scaler.mean.toArray(), scaler.std.toArray(),
                                  lr.coefficients.toArray()):
        z = (F.col(name) - F.lit(float(mean))) / F.lit(float(std) if std > 0 else 1.0)
        logit = logit + F.lit(float(w)) * z
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    scores = feats.select(
        "customer_id", "split", F.col("label").cast("int").alias("label"),
        probability.alias("probability"),
        (probability > F.lit(float(lr.getThreshold()))).cast("int").alias("prediction"))
    metrics = held_out_metrics(scores.where(F.col("split") == "test"))
    return scores, metrics


# Probability bins of the ROC curve; the area is exact up to ties within a bin.
ROC_BINS = 10_000


def held_out_metrics(test: DataFrame, bins: int = ROC_BINS) -> dict:
    """Accuracy and area under the ROC curve of scored rows (label, probability, prediction).

    The curve comes from a per-bin count of positives and negatives (at most
    ``bins + 1`` rows reach the driver), so it scales with the bins, not the rows.
    """
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins)).cast("int")
    hist = test.groupBy(b.alias("bin")).agg(
        F.sum(F.col("label")).alias("pos"), F.sum(1 - F.col("label")).alias("neg"),
        F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("hits")).collect()
    if not hist:
        return {}
    total_pos = sum(r["pos"] for r in hist)
    total_neg = sum(r["neg"] for r in hist)
    metrics = {"test_accuracy": sum(r["hits"] for r in hist) / (total_pos + total_neg)}
    if total_pos and total_neg:
        # walk bins from the highest score down; ties within a bin count half
        area, neg_above = 0.0, 0
        for r in sorted(hist, key=lambda r: -r["bin"]):
            area += r["pos"] * (neg_above + 0.5 * r["neg"])
            neg_above += r["neg"]
        metrics["test_auc"] = 1.0 - area / (total_pos * total_neg)
    return metrics
