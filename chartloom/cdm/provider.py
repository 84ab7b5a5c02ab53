"""Build the provider table from the doctors referenced in source records and their staff accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from chartloom.cdm.person import parse_birth_year
from chartloom.functions.parsing import as_text
from chartloom.model import concepts


def providers(provider_ids: DataFrame, staff_accounts: DataFrame) -> DataFrame:
    """Build one row per doctor from their latest account. A missing name defaults to the user id."""
    latest_accounts = staff_accounts.groupBy(as_text("user_id").alias("user_id")).agg(
        F.max(struct("modified_at", "user_name", "dept", "birth")).alias("account")
    )
    return provider_ids.join(latest_accounts, "user_id", "left").select(
        "provider_id",
        coalesce(as_text("account.user_name"), "user_id").alias("provider_name"),
        col("user_id").alias("provider_source_value"),
        as_text("account.dept").alias("specialty_source_value"),
        parse_birth_year("account.birth").alias("year_of_birth"),
        lit(concepts.NO_MATCH).alias("specialty_concept_id"),
        lit(concepts.NO_MATCH).alias("gender_concept_id"),
    )
