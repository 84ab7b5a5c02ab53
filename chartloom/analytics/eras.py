"""Build eras: continuous periods in which a person has a condition or takes an ingredient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from chartloom.model import concepts
from chartloom.model.layout import TableSchema
from chartloom.operators.intervals import merge_into_eras
from chartloom.operators.joins import lookup_join

# Maximum gap allowed within an era (the CDM's conventional persistence window).
PERSISTENCE_DAYS = 30

CONDITION_ERA = TableSchema.of(
    "condition_era",
    """condition_era_id* person_id* condition_concept_id* condition_era_start_date*
    condition_era_end_date* condition_occurrence_count""",
)
DRUG_ERA = TableSchema.of(
    "drug_era",
    """drug_era_id* person_id* drug_concept_id* drug_era_start_date* drug_era_end_date*
    drug_exposure_count gap_days""",
)


def build_condition_eras(
    conditions: DataFrame, max_gap_days: int = PERSISTENCE_DAYS
) -> DataFrame:
    """Build ``condition_era`` rows without era IDs. Unmapped conditions are excluded."""
    mapped = conditions.filter(col("condition_concept_id") != concepts.NO_MATCH)
    start_date = col("condition_start_date")
    eras = merge_into_eras(
        mapped,
        ["person_id", "condition_concept_id"],
        start_date,
        start_date,
        max_gap_days,
    )
    return eras.drop("gap_days").toDF(*CONDITION_ERA.columns[1:])


def build_drug_eras(
    exposures: DataFrame, drug_strength: DataFrame, max_gap_days: int = PERSISTENCE_DAYS
) -> DataFrame:
    """Build ``drug_era`` rows without era IDs. A combination drug counts toward each ingredient.

    An exposure whose end date is null or precedes its start date covers only its start date.
    """
    ingredients = (
        drug_strength.select("drug_concept_id", "ingredient_concept_id")
        .dropna()
        .distinct()
    )
    start_date = col("drug_exposure_start_date")
    eras = merge_into_eras(
        lookup_join(exposures, ingredients, ["drug_concept_id"], "inner"),
        ["person_id", "ingredient_concept_id"],
        start_date,
        greatest(start_date, "drug_exposure_end_date"),
        max_gap_days,
    )
    return eras.toDF(*DRUG_ERA.columns[1:])
