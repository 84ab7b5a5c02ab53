"""Code-to-concept lookups from the national claim map and the hospital's local maps.

The lookups use only unions and aggregations, never joins. This keeps Spark's size estimates
accurate, so it broadcasts the maps when they are small and shuffles them otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, replace, struct

from chartloom.functions.parsing import ColumnOrName, as_code, as_integer, as_text
from chartloom.model import concepts
from chartloom.sources.extract import Extract
from chartloom.sources.records import has

CLAIM = "claim"
CONDITION = "condition"
DRUG = "drug"
LAB = "lab"
ADMIT_FROM = "admit_from"
DISCHARGE_TO = "discharge_to"

CONCEPT_ID_COLUMNS = ("concept_id", "source_concept_id")


def remove_dots(column: str) -> Column:
    return replace(column, lit("."), lit(""))


class CodeMaps:
    """Lookups derived from the typed map ``rows``."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @classmethod
    def of(cls, extract: Extract) -> CodeMaps:
        return cls.from_staged(extract["code_maps"])

    @classmethod
    def from_staged(cls, staged_df: DataFrame) -> CodeMaps:
        """Parse staged string columns, normalizing codes and lab names for matching."""
        return cls(
            staged_df.select(
                as_text("map_name").alias("map_name"),
                as_code("local_code").alias("code"),
                as_text("target_domain").alias("domain"),
                as_integer("target_concept").alias("concept_id"),
                as_integer("source_concept").alias("source_concept_id"),
                as_text("invalid_reason").isNull().alias("in_force"),
                as_code("lab_name").alias("lab_key"),
                as_code("item_name").alias("item_key"),
                as_integer("left_concept").alias("left_concept_id"),
                as_integer("right_concept").alias("right_concept_id"),
            )
        )

    def named(self, map_name: str) -> DataFrame:
        return self.rows.filter(col("map_name") == map_name)

    def valid_claims(self, domain: str | None = None) -> DataFrame:
        """Return claim mappings with a code, a concept and no invalid reason, ignoring dates."""
        valid_df = self.named(CLAIM).filter(has("code", "concept_id") & col("in_force"))
        if domain is not None:
            valid_df = valid_df.filter(col("domain") == domain)
        return valid_df.select("domain", "code", *CONCEPT_ID_COLUMNS)

    def concept_pairs(self) -> DataFrame:
        """Return distinct code-to-concept pairs per domain from the claim and local drug maps."""
        claim_df = (
            self.valid_claims()
            .filter(has("domain"))
            .withColumn("in_claim_map", lit(True))
        )
        local_drug_df = (
            self.named(DRUG)
            .filter(has("code", "concept_id"))
            .select(lit(concepts.DRUG), "code", *CONCEPT_ID_COLUMNS, lit(False))
        )
        return (
            claim_df.union(local_drug_df)
            .groupBy("domain", "code", *CONCEPT_ID_COLUMNS)
            .agg(bool_or("in_claim_map").alias("in_claim_map"))
        )

    def condition_concepts(self) -> DataFrame:
        """Return the lowest concept ID pair in the claim map for each diagnosis code."""
        return _select_best_mapping(self.valid_claims(concepts.CONDITION))

    def condition_concepts_with_fallback(self) -> DataFrame:
        """Return ``condition_concepts``, falling back to local map codes with dots removed."""
        claim_df = self.valid_claims(concepts.CONDITION).select(
            "code", *CONCEPT_ID_COLUMNS
        )
        local_df = (
            self.named(CONDITION)
            .filter("in_force")
            .select(remove_dots("code"), *CONCEPT_ID_COLUMNS)
        )
        candidates_df = claim_df.withColumn("own", lit(False)).union(
            local_df.withColumn("own", lit(True))
        )
        return _select_best_mapping(candidates_df, "own", col("concept_id").isNull())

    def value_concepts(self, map_name: str) -> DataFrame:
        """Return one concept per code from a simple value map, such as admission sources."""
        return (
            self.named(map_name)
            .groupBy("code")
            .agg(F.min("concept_id").alias("concept_id"))
        )

    def lab_concepts(self) -> DataFrame:
        """Return the common, left-eye and right-eye concepts for each device and item name."""
        columns = ("concept_id", "left_concept_id", "right_concept_id")
        return (
            self.named(LAB)
            .groupBy("lab_key", "item_key")
            .agg(*(F.min(name).alias(name) for name in columns))
        )


def _select_best_mapping(
    candidates_df: DataFrame, *order_by: ColumnOrName
) -> DataFrame:
    best = F.min(struct(*order_by, *CONCEPT_ID_COLUMNS))
    return candidates_df.groupBy("code").agg(
        *(best[name].alias(name) for name in CONCEPT_ID_COLUMNS)
    )


def with_lab_keys(items_df: DataFrame) -> DataFrame:
    """Add the ``lab_concepts`` join keys to device items."""
    return items_df.withColumns(
        {"lab_key": as_code("lab_name"), "item_key": as_code("item_name")}
    )
