"""Worklists of unmapped codes and items, with usage metrics for prioritizing them.

Mapped codes are filtered out before aggregation, so only the small unmapped subset is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chartloom.functions.amounts import truncated_total
from chartloom.functions.parsing import as_code, as_integer, as_text, text_or_empty
from chartloom.mapping.code_maps import CodeMaps, with_lab_keys
from chartloom.model import concepts
from chartloom.operators.joins import lookup_join
from chartloom.sources.extract import Extract
from chartloom.sources.records import (
    DRUG_FEE_CLASS,
    MATERIAL_FEE_CLASS,
    has,
    explode_lab_items,
    explode_lab_values,
    parse_diagnoses,
    parse_lab_runs,
    typed_lines,
)

# Names are truncated to fit a column in the curation reports.
MAX_NAME_LENGTH = 200
_NAME_COLUMNS = ("name_local", "name_en")


def filter_unmapped(
    records: DataFrame, maps: CodeMaps, domain: str | None = None
) -> DataFrame:
    """Return patient records whose code has no valid claim mapping in ``domain`` (default: any)."""
    mapped_codes = maps.valid_claims(domain).select("code")
    return lookup_join(
        records.filter(has("pt", "code")), mapped_codes, ["code"], "left_anti"
    )


def _usage_aggregations(*names: str) -> list[Column]:
    measures = {
        "item_name": lambda: F.max(as_text("entry.item_name", MAX_NAME_LENGTH)),
        "dx_name": lambda: F.max(as_text("entry.dx_name", MAX_NAME_LENGTH)),
        "use_count": lambda: count("*"),
        "amount_total": lambda: truncated_total("amount"),
        "first_used": lambda: F.min("svc_date"),
        "last_used": lambda: F.max("svc_date"),
    }
    return [measures[name]().alias(name) for name in names]


def _summarize_code_usage(
    lines: DataFrame, master: DataFrame, attributes: str, measures: str
) -> DataFrame:
    """Return each code's item name, the max of each master attribute, and its usage measures."""
    code_attributes = master.groupBy(as_code("claim_code").alias("code")).agg(
        *(
            F.max(
                as_text(name, MAX_NAME_LENGTH if name in _NAME_COLUMNS else None)
            ).alias(name)
            for name in attributes.split()
        )
    )
    usage = lines.groupBy("code").agg(
        *_usage_aggregations("item_name", *measures.split())
    )
    return usage.join(code_attributes, "code", "left").select(
        "code", "item_name", *attributes.split(), *measures.split()
    )


def conditions_to_map(extract: Extract) -> DataFrame:
    """Return unmapped diagnosis codes, including those of suspected and ruled-out diagnoses."""
    diagnoses = parse_diagnoses(extract["diagnoses"])
    return (
        filter_unmapped(diagnoses, CodeMaps.of(extract), concepts.CONDITION)
        .groupBy("code")
        .agg(*_usage_aggregations("dx_name", "use_count", "first_used", "last_used"))
    )


def drugs_to_map(extract: Extract) -> DataFrame:
    """Return the codes on drug charge lines that have no drug concept in the claim map."""
    lines = typed_lines(extract["charge_lines"]).filter(
        col("fee_class") == DRUG_FEE_CLASS
    )
    return _summarize_code_usage(
        filter_unmapped(lines, CodeMaps.of(extract), concepts.DRUG),
        extract["code_master"],
        attributes="name_local ingredient maker",
        measures="use_count amount_total last_used",
    )


def devices_to_map(extract: Extract) -> DataFrame:
    """Return codes classed as materials in the master with no device concept in the claim map."""
    materials = extract["code_master"].filter(
        as_integer("fee_class") == MATERIAL_FEE_CLASS
    )
    material_codes = materials.select(as_code("claim_code").alias("code"))
    lines = lookup_join(
        typed_lines(extract["charge_lines"]), material_codes, ["code"], "left_semi"
    )
    return _summarize_code_usage(
        filter_unmapped(lines, CodeMaps.of(extract), concepts.DEVICE),
        materials,
        attributes="name_local name_en spec maker ins_class",
        measures="use_count amount_total last_used",
    )


def procedures_to_map(extract: Extract) -> DataFrame:
    """Return codes that are neither drugs nor materials and have no concept in any domain."""
    lines = typed_lines(extract["charge_lines"])
    non_drug_lines = lines.filter(~col("fee_class").eqNullSafe(DRUG_FEE_CLASS))
    is_drug_or_material = col("fee_class").isin(
        str(DRUG_FEE_CLASS), str(MATERIAL_FEE_CLASS)
    )
    return _summarize_code_usage(
        filter_unmapped(non_drug_lines, CodeMaps.of(extract)),
        extract["code_master"],
        attributes="name_local ins_class fee_class",
        measures="use_count amount_total first_used last_used",
    ).filter(~is_drug_or_material.eqNullSafe(True))


def lab_items_to_map(extract: Extract) -> DataFrame:
    """Return named lab items with no general, left-eye or right-eye concept, even if unused."""
    mappings = CodeMaps.of(extract).lab_concepts()
    mappings = mappings.dropna(
        "all", subset=["concept_id", "left_concept_id", "right_concept_id"]
    )
    usage = (
        explode_lab_values(parse_lab_runs(extract["lab_results"]))
        .groupBy("lab_id", "item_no")
        .agg(count("*").alias("use_count"), F.max("reg_date").alias("last_used"))
    )
    return (
        with_lab_keys(explode_lab_items(extract["lab_devices"]))
        .join(mappings, ["lab_key", "item_key"], "left_anti")
        .join(usage, ["lab_id", "item_no"], "left")
        .select(
            "lab_id",
            "item_no",
            *(
                as_text(name).alias(name)
                for name in ("lab_name", "item_name", "symbol")
            ),
            "use_count",
            "last_used",
        )
        .fillna(0, "use_count")
    )


def lines_without_code(extract: Extract) -> DataFrame:
    """Aggregate uncoded (in-house) charge lines by item name, care setting and insurance class."""
    return (
        typed_lines(extract["charge_lines"])
        .filter(has("pt") & col("code").isNull())
        .groupBy(
            text_or_empty("entry.item_name", MAX_NAME_LENGTH).alias("item_name"),
            "src",
            text_or_empty("ins_class").alias("ins_class"),
        )
        .agg(
            *_usage_aggregations("use_count", "amount_total", "first_used", "last_used")
        )
    )
