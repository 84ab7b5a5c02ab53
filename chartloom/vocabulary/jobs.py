"""Vocabulary jobs. Each reads the vocabulary release files from the extract at ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from chartloom.mapping.code_maps import CodeMaps
from chartloom.model.vocabulary import CONCEPT, CONCEPT_ANCESTOR, CONCEPT_RELATIONSHIP
from chartloom.runtime.scratch import materialize, temporary_tables
from chartloom.sources.hospital_tables import open_extract
from chartloom.sources.warehouse import Warehouse
from chartloom.vocabulary.hierarchy import (
    build_concept_ancestors,
    build_concept_tree,
    resolve_replacements,
)
from chartloom.vocabulary.release import Release, delivered_table, load_release


def vocabulary_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the nine vocabulary tables from the release and return per-table load counts."""
    raw_release = Release.among(open_extract(spark, source)["reference_files"])
    with temporary_tables(spark):
        return load_release(
            Release(raw_release.delivery.unpacked()), Warehouse(spark, target)
        )


def vocabulary_concepts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite only the concept table and return its rows with their source line numbers."""
    concepts_df = materialize(delivered_table(open_extract(spark, source), CONCEPT))
    Warehouse(spark, target).replace(CONCEPT.name, CONCEPT.conform(concepts_df))
    return concepts_df


def concept_ancestor_closure(spark: SparkSession, source: str) -> DataFrame:
    """Derive all concept ancestors as the transitive closure of the direct parent relationships."""
    return build_concept_ancestors(
        delivered_table(open_extract(spark, source), CONCEPT_RELATIONSHIP)
    )


def concept_hierarchy(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the hierarchy used by browsing tools, with one root path per clinical concept."""
    schemas = (CONCEPT, CONCEPT_RELATIONSHIP, CONCEPT_ANCESTOR)
    release = Release.among(open_extract(spark, source)["reference_files"], schemas)
    with temporary_tables(spark):
        tree_df = build_concept_tree(*map(release.table, schemas))
        return Warehouse(spark, target).replace("concept_hierarchy", tree_df)


def concept_replacement_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each retired concept's replacement and count codes still using the retired one."""
    extract = open_extract(spark, source)
    code_counts_df = (
        CodeMaps.of(extract)
        .valid_claims()
        .groupBy("concept_id")
        .agg(count_distinct("code").alias("mapped_codes"))
    )
    replacements_df = resolve_replacements(
        delivered_table(extract, CONCEPT_RELATIONSHIP)
    )
    return replacements_df.join(code_counts_df, "concept_id", "left").fillna(
        0, "mapped_codes"
    )
