"""A model of the risk that a patient misses their next drug pickup.

Every dated pickup with a due date is an example. Its outcome is known once
the due date plus ``late_days`` lies before ``as_of``: the patient missed it if
they did not come back within ``late_days`` days of the due date. Features
describe the pickup and the patient's pickups on earlier days, which is what is
known when the pickup takes place, in training and in scoring alike. Histories
are summed up per patient and day, so a patient with a very long one is spread
over many tasks, and Spark MLlib fits the regression by distributed gradient steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes, Period
from cohortspark.functions import days_between, ts
from cohortspark.operators import analytics, cohorts
from cohortspark.sources.tables import Tables

FEATURES = [
    "scheduled_days",
    "age_years",
    "female",
    "days_on_treatment",
    "earlier_pickups",
    "earlier_missed_rate",
    "earlier_mean_days_late",
    "has_history",
]


def with_features(t: Tables, points: DataFrame, visits: DataFrame, late_days: int = 7) -> DataFrame:
    """Add the model's features to pickups (``patient_id``, ``encounter_datetime``, ``due_date``).

    ``visits`` are the pickups of :func:`cohortspark.operators.analytics.pickup_adherence`; a point's history is those
    on earlier days. By the time of the point each of them has been followed by another pickup, so its delay is known.
    """
    late = F.greatest(F.col("days_late"), F.lit(0))
    history = visits.select("patient_id", F.to_date("encounter_datetime").alias("_day"), late.alias("_late")).groupBy(
        "patient_id", "_day"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_late") > late_days, True)).alias("_missed"),
        F.sum("_late").alias("_late"),
    ).withColumn("_visit_day", F.col("_day"))
    asked = points.select("patient_id", F.to_date("encounter_datetime").alias("_day")).distinct()
    before = Window.partitionBy("patient_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    people = t.person.select(F.col("person_id").alias("patient_id"), "gender", "birthdate")
    days = asked.join(history, ["patient_id", "_day"], "full").select(
        "patient_id",
        "_day",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_n", "_missed", "_late")],
        F.min("_visit_day").over(before).alias("_since"),
    ).join(people, "patient_id", "left")
    rows = points.withColumn("_day", F.to_date("encounter_datetime")).join(days, ["patient_id", "_day"])
    known = F.col("_n") > 0
    features = {
        "scheduled_days": days_between(F.col("due_date"), F.col("encounter_datetime")),
        "age_years": F.coalesce(F.datediff("_day", "birthdate") / F.lit(365.25), F.lit(35.0)),
        "female": F.coalesce(F.upper(F.trim("gender")) == "F", F.lit(False)),
        "days_on_treatment": F.coalesce(F.datediff("_day", "_since"), F.lit(0)),
        "earlier_pickups": F.col("_n"),
        "earlier_missed_rate": F.when(known, F.col("_missed") / F.col("_n")).otherwise(0.0),
        "earlier_mean_days_late": F.when(known, F.col("_late") / F.col("_n")).otherwise(0.0),
        "has_history": known,
    }
    return rows.select(*points.columns, *[value.cast("double").alias(name) for name, value in features.items()])


def pickup_examples(t: Tables, as_of: datetime, late_days: int = 7, codes: Codes = CODES) -> DataFrame:
    """One row per dated pickup up to ``as_of`` with a due date: features, and the
    outcome ``missed`` (NULL while it cannot be known yet)."""
    end = ts(as_of)
    visits = analytics.pickup_adherence(t, codes).filter(F.col("encounter_datetime") <= end)
    observable = F.date_add(F.to_date("due_date"), late_days) < F.to_date(end)
    came_back = F.col("next_pickup").isNotNull() & (F.col("next_pickup") <= end) & (F.col("days_late") <= late_days)
    points = visits.select(
        "encounter_id", "patient_id", "encounter_datetime", "due_date",
        F.when(observable, F.when(came_back, F.lit(0.0)).otherwise(F.lit(1.0))).alias("missed"),
    )
    return with_features(t, points, visits, late_days)


@dataclass(frozen=True)
class RiskModel:
    """A fitted pipeline, its held-out area under the ROC curve, and the example counts."""

    model: PipelineModel
    test_auc: float
    train_rows: int
    test_rows: int


def train_risk_model(
    examples: DataFrame, test_fraction: float = 0.2, seed: int = 7, max_iter: int = 20
) -> RiskModel:
    """Fit a logistic regression on examples with a known outcome.

    Patients, not pickups, are split between training and held-out test, so
    no patient's pickups appear on both sides; the held-out area under the ROC
    curve is returned with the model.
    """
    # Every example is used, on one side or the other: a patient's side follows
    # from a seeded 64-bit hash of their id falling below a cut point.
    cut = int(-(2**63) + test_fraction * 2**64)
    held_out = F.xxhash64(F.col("patient_id"), F.lit(seed)) < F.lit(cut)
    known = examples.filter(F.col("missed").isNotNull()).select("patient_id", "missed", *FEATURES)
    # The optimiser passes over the training rows once per iteration: keep them
    # materialised (spilling to disk when they do not fit in memory).
    train = known.filter(~held_out).persist(StorageLevel.MEMORY_AND_DISK)
    test = known.filter(held_out)
    # The regression standardises features internally, so no scaling stage is needed.
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(labelCol="missed", featuresCol="features", maxIter=max_iter, regParam=0.01, tol=1e-4),
        ]
    )
    model = pipeline.fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="missed", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(model.transform(test))
    sizes = {r["held_out"]: r["count"] for r in known.groupBy(held_out.alias("held_out")).count().collect()}
    result = RiskModel(model=model, test_auc=auc, train_rows=sizes.get(False, 0), test_rows=sizes.get(True, 0))
    train.unpersist()
    return result


def score_active_patients(
    t: Tables, p: Period, model: PipelineModel, grace_days: int = 28, late_days: int = 7, codes: Codes = CODES
) -> DataFrame:
    """Risk for each patient currently on ART at the facility (see ``current_on_art``),
    scored on their latest pickup there."""
    active = cohorts.current_on_art(t, p, grace_days, codes).withColumnRenamed("last_pickup", "encounter_datetime")
    visits = analytics.pickup_adherence(t, codes).filter(F.col("encounter_datetime") <= ts(p.end))
    return model.transform(with_features(t, active, visits, late_days)).select(
        *cohorts.KEY, F.col("encounter_datetime").alias("last_pickup"), "due_date",
        vector_to_array("probability")[1].alias("risk"),
    )
