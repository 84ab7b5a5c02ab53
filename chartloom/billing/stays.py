"""Match inpatient charge lines to hospital stays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.intervals import find_latest_covering_interval
from chartloom.operators.joins import lookup_join
from chartloom.sources.extract import INPATIENT, is_from_sources
from chartloom.sources.records import has, parse_encounters

OPEN_STAY_END_DATE = date.max


def build_stays(encounters: DataFrame) -> DataFrame:
    """Return one row per patient and ``admit_date``. A stay is open if any end date is null."""
    end_date = coalesce("end_date", lit(OPEN_STAY_END_DATE.isoformat()).cast("date"))
    return (
        parse_encounters(encounters.filter(is_from_sources(INPATIENT)))
        .filter(has("pt", "visit_date"))
        .groupBy("pt", col("visit_date").alias("admit_date"))
        .agg(F.max(end_date).alias("discharge_date"))
    )


def with_stay_dates(
    lines: DataFrame, encounters: DataFrame, visit_ids: DataFrame | None = None
) -> DataFrame:
    """Add the ``admit_date`` and ``discharge_date`` of each line's stay, or null if none matches.

    Stays can overlap. Among those covering the service date, the one with the latest admission is
    used, which may be an older stay if a newer one has already ended. If the ``visit_ids`` mapping
    is given, ``visit_occurrence_id`` is added as well.
    """
    stay_lookup = find_latest_covering_interval(
        lines,
        build_stays(encounters),
        "pt",
        "svc_date",
        start="admit_date",
        end="discharge_date",
    )
    if visit_ids is not None:
        stay_ids = visit_ids.filter(col("src") == INPATIENT).select(
            "pt", col("visit_date").alias("admit_date"), "visit_occurrence_id"
        )
        stay_lookup = lookup_join(stay_lookup, stay_ids, ["pt", "admit_date"])
    return salted_lookup_join(lines, stay_lookup, ["pt", "svc_date"], keys_like=lines)
