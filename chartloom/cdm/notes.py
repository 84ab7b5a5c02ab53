"""Build the note table from clinical free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim

from chartloom.cdm.links import ForeignKeyResolver
from chartloom.functions.parsing import as_date, as_text
from chartloom.model import concepts
from chartloom.operators.text_order import with_sort_key

_PATIENT_DAY_KEY = ("pt", "note_date", "src")
# Sort order for id assignment. Ties are broken by the full note text.
NOTE_ORDER = (*_PATIENT_DAY_KEY, "text_key")


def build_notes(clinical_notes: DataFrame, links: ForeignKeyResolver) -> DataFrame:
    """Build a row for each non-blank note, with its text unchanged. Invalid dates become null."""
    notes = clinical_notes.filter(trim("body") != "").select(
        as_text("pt").alias("pt"),
        trim("src").alias("src"),
        as_date("svc_date").alias("note_date"),
        col("body").alias("note_text"),
    )
    notes_with_sort_key = with_sort_key(
        notes, _PATIENT_DAY_KEY, "note_text", "text_key"
    )
    return links.to_visit_and_person(
        notes_with_sort_key, "note_date", keys_like=notes
    ).withColumns(
        {
            "note_type_concept_id": lit(concepts.EHR_RECORD),
            "note_class_concept_id": lit(concepts.CLINICAL_NOTE),
            "encoding_concept_id": lit(concepts.UTF8_ENCODING),
            "language_concept_id": lit(concepts.KOREAN_LANGUAGE),
        }
    )
