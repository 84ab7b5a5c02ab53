"""Extracts of the hospital's master tables, and drafts of its local code maps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from chartloom.functions.parsing import (
    ColumnOrName,
    as_code,
    as_date,
    as_integer,
    as_text,
    null_if_zero,
)
from chartloom.model import concepts
from chartloom.operators.frames import union_all
from chartloom.operators.joins import lookup_join
from chartloom.sources.delivery import SourceFile, SourceFileSet
from chartloom.sources.extract import Extract
from chartloom.sources.records import DRUG_FEE_CLASS, explode_lab_items

DIAGNOSIS_MASTER_PATH = "master/diagnosis_codes.csv"


def current_drugs(extract: Extract) -> DataFrame:
    """Return each code's raw master rows for the latest date on which it was classed as a drug."""
    master = extract["code_master"]
    versions = master.withColumns(
        {"code": as_code("claim_code"), "day": as_date("apply_date")}
    )
    latest_dates = (
        versions.filter(as_integer("fee_class") == DRUG_FEE_CLASS)
        .groupBy("code")
        .agg(F.max("day").alias("day"))
    )
    return versions.join(latest_dates, ["code", "day"], "left_semi").select(
        *master.columns
    )


def device_items(extract: Extract) -> DataFrame:
    return explode_lab_items(extract["lab_devices"])


def diagnosis_codes(extract: Extract) -> DataFrame:
    """Return all rows and columns of the hospital's diagnosis code list."""
    source_files = SourceFileSet.of_files(
        extract["reference_files"], [DIAGNOSIS_MASTER_PATH]
    )
    return source_files.file(
        DIAGNOSIS_MASTER_PATH, ("dx_code", "dx_name", "apply_date")
    ).as_text_table()


def _read_claim_rows(claim_file: SourceFile, source_domain: str) -> DataFrame:
    in_domain = as_code(claim_file.field("SOURCE_DOMAIN_ID")) == source_domain.upper()
    return (
        claim_file.rows()
        .filter(in_domain)
        .select(
            col("line_no").alias("map_line_no"),
            claim_file.field("LOCAL_CD1").alias("code"),
            as_integer(claim_file.field("TARGET_CONCEPT_ID_1")).alias(
                "target_concept_id"
            ),
            as_integer(claim_file.field("SOURCE_CONCEPT_ID")).alias(
                "source_concept_id"
            ),
            as_text(claim_file.field("INVALID_REASON")).isNull().alias("in_force"),
        )
    )


@dataclass(frozen=True)
class MapDraft:
    """A draft map that joins hospital rows to claim map rows on an exact ``code`` match."""

    own: DataFrame
    claims: DataFrame
    columns: tuple[ColumnOrName, ...]

    def rows(self) -> DataFrame:
        """Return one row per match, keeping unmatched hospital rows for manual mapping."""
        return lookup_join(self.own, self.claims, ["code"]).select(*self.columns)

    def input_sizes(self) -> dict[str, int]:
        """Count rows and distinct codes per side. Codes duplicated on both fan out the join."""
        counts = union_all(
            df.agg(lit(side).alias("side"), count("*"), count_distinct("code"))
            for side, df in (("hospital", self.own), ("claim_map", self.claims))
        )
        sizes = {}
        for side, row_count, code_count in counts.collect():
            sizes |= {f"{side}_rows": row_count, f"{side}_codes": code_count}
        return sizes


def draft_condition_map(master_file: SourceFile, claim_file: SourceFile) -> MapDraft:
    """Match the diagnosis master to the claim map's source concepts, including invalidated rows."""
    diagnoses = master_file.rows().select(
        "line_no",
        master_file.field("dx_code").alias("code"),
        master_file.field("dx_name").alias("dx_name"),
    )
    dx_code = col("code").alias("dx_code")
    columns = ("line_no", "map_line_no", dx_code, "dx_name", "source_concept_id")
    return MapDraft(
        diagnoses, _read_claim_rows(claim_file, concepts.CONDITION), columns
    )


def draft_drug_map(drugs: DataFrame, claim_file: SourceFile) -> MapDraft:
    """Match ``current_drugs`` output to valid claim map rows; concept ID 0 becomes null."""
    claims = _read_claim_rows(claim_file, concepts.DRUG).filter("in_force")
    concept_ids = (
        null_if_zero(c).alias(c) for c in ("target_concept_id", "source_concept_id")
    )
    columns = ("claim_code", "name_local", *concept_ids)
    return MapDraft(drugs.withColumn("code", col("claim_code")), claims, columns)
