"""Predict the probability that an outpatient is admitted in the following year.

A logistic regression is trained on all earlier years. Each outpatient's features are computed as
of year end, and the label is whether they were admitted in the following year.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    make_date,
    when,
)

from chartloom.cdm.person import get_latest_patients
from chartloom.cdm.visits import EMERGENCY_VISIT_KIND
from chartloom.functions.amounts import null_to_zero
from chartloom.model import concepts
from chartloom.operators.frames import union_all
from chartloom.runtime.scratch import materialize
from chartloom.sources.extract import INPATIENT, OUTPATIENT, Extract
from chartloom.sources.records import (
    DRUG_FEE_CLASS,
    MATERIAL_FEE_CLASS,
    has,
    parse_diagnoses,
    parse_encounters,
    typed_lines,
)

MAX_PLAUSIBLE_AGE = 110
REGULARIZATION = 0.01
# Floating-point sums across partitions vary slightly between runs, so round off that noise.
RISK_DECIMALS = 6

_ACTIVITY_TYPES = (
    "visit",
    "emergency",
    "admission",
    "diagnosis",
    "drug",
    "material",
    "other_item",
)


def _build_activity_records(extract: Extract) -> DataFrame:
    """Union encounters, diagnoses and charge lines into (``pt``, ``day``, ``kind``) rows."""
    src, fee_class = col("src"), col("fee_class")
    encounter_type = (
        when(src == INPATIENT, "admission")
        .when(
            (src == OUTPATIENT) & (col("visit_kind") == EMERGENCY_VISIT_KIND),
            "emergency",
        )
        .when(src == OUTPATIENT, "visit")
    )
    item_type = (
        when(fee_class == DRUG_FEE_CLASS, "drug")
        .when(fee_class == MATERIAL_FEE_CLASS, "material")
        .otherwise("other_item")
    )
    return union_all(
        df.select("pt", col(date_col).alias("day"), activity_type.alias("kind"))
        for df, date_col, activity_type in (
            (parse_encounters(extract["encounters"]), "visit_date", encounter_type),
            (parse_diagnoses(extract["diagnoses"]), "svc_date", lit("diagnosis")),
            (typed_lines(extract["charge_lines"]), "svc_date", item_type),
        )
    ).filter(has("pt", "kind"))


def _feature_columns() -> dict[str, Column]:
    """Return patient-year features: demographics, recency, and yearly and cumulative activity."""
    history_window = Window.partitionBy("pt").orderBy("year")
    year_end = make_date("year", lit(12), lit(31))
    age = col("year") - col("year_of_birth")
    age = when(age.between(0, MAX_PLAUSIBLE_AGE), age / 100)
    days_inactive = datediff(year_end, "last_day")
    return {
        "age": null_to_zero(age),
        "age_squared": null_to_zero(age * age),
        "age_unknown": age.isNull(),
        "female": col("gender_concept_id").eqNullSafe(concepts.FEMALE),
        "years_idle": days_inactive / 365,
        "log_days_idle": log1p(days_inactive),
        "log_days_known": log1p(
            datediff(year_end, F.min("first_day").over(history_window))
        ),
        **{f"log_{kind}": log1p(kind) for kind in _ACTIVITY_TYPES},
        **{
            f"log_{kind}_ever": log1p(F.sum(kind).over(history_window))
            for kind in _ACTIVITY_TYPES
        },
    }


def build_patient_year_features(extract: Extract, last_year: int) -> DataFrame:
    """Return one row per outpatient and ``year``, with ``features`` and the next year's ``label``.

    Records are pre-aggregated by patient and year, so each window partition has one row per year.
    """
    yearly_activity = (
        _build_activity_records(extract)
        .groupBy("pt", F.year("day").alias("year"))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *(count_if(col("kind") == kind).alias(kind) for kind in _ACTIVITY_TYPES),
        )
        .filter(col("year") <= last_year)
    )
    next_year_window = Window.partitionBy("pt").orderBy("year").rangeBetween(1, 1)
    features = _feature_columns()
    patient_years = (
        yearly_activity.join(get_latest_patients(extract["patients"]), "pt", "left")
        .withColumns({name: expr.cast("double") for name, expr in features.items()})
        .withColumn(
            "label",
            (null_to_zero(F.sum("admission").over(next_year_window)) > 0).cast(
                "double"
            ),
        )
        .filter(col("visit") + col("emergency") > 0)
        .select("pt", "year", "label", *features)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(materialize(patient_years)).select(
        "pt", "year", "label", "features"
    )


def predict_admission_risk(extract: Extract, year: int) -> tuple[DataFrame, float]:
    """Return (``pt``, ``risk``) for the outpatients of ``year``, and the base admission rate.

    The base rate is the fallback risk for patients with no history. To avoid data leakage,
    training and scoring use only rows entered by the end of ``year``.
    """
    dataset = build_patient_year_features(
        extract.entered_before(date(year + 1, 1, 1)), year
    )
    training_set = dataset.filter(col("year") < year)
    scoring_set = dataset.filter(col("year") == year)
    base_rate = training_set.agg(null_to_zero(avg("label"))).first()[0]
    if base_rate in (0, 1):
        return scoring_set.select("pt", lit(base_rate).alias("risk")), base_rate
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=30).fit(training_set)
    risk = F.round(vector_to_array(col("probability"))[1], RISK_DECIMALS)
    return model.transform(scoring_set).select("pt", risk.alias("risk")), base_rate


def build_admission_labels(encounters: DataFrame, year: int) -> DataFrame:
    """Label each outpatient (``pt``) of ``year`` with whether they were ``admitted`` next year."""

    def has_encounter(src: str, visit_year: int) -> Column:
        return bool_or((col("src") == src) & (F.year("visit_date") == visit_year))

    return (
        parse_encounters(encounters)
        .filter(F.year("visit_date").isin(year, year + 1))
        .groupBy("pt")
        .agg(
            has_encounter(OUTPATIENT, year).alias("seen"),
            has_encounter(INPATIENT, year + 1).alias("admitted"),
        )
        .filter("seen")
        .drop("seen")
    )


def compute_auroc(predictions: DataFrame) -> float:
    """Return the area under the ROC curve for ``risk`` against the ``admitted`` label."""
    labelled = predictions.select("risk", col("admitted").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
