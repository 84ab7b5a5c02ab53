"""Derive concept ancestors and replacements for retired concepts from vocabulary relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from chartloom.model.tables import EVENT_TABLES
from chartloom.operators.graphs import resolve_chains, transitive_closure
from chartloom.operators.joins import lookup_join
from chartloom.runtime.scratch import materialize

IS_A = "Is a"
REPLACED_BY = "Concept replaced by"
PATH_SEPARATOR = " > "


def _links(relationships_df: DataFrame, relationship_id: str) -> DataFrame:
    return (
        relationships_df.filter(
            (col("relationship_id") == relationship_id) & col("invalid_reason").isNull()
        )
        .select(
            col("concept_id_1").alias("source"), col("concept_id_2").alias("target")
        )
        .dropna()
    )


def build_concept_ancestors(relationships_df: DataFrame) -> DataFrame:
    """Return each concept's ancestors at any depth, using the ``concept_ancestor`` schema."""
    return transitive_closure(_links(relationships_df, IS_A)).select(
        col("target").alias("ancestor_concept_id"),
        col("source").alias("descendant_concept_id"),
        col("shortest").alias("min_levels_of_separation"),
        col("longest").alias("max_levels_of_separation"),
    )


def resolve_replacements(relationships_df: DataFrame) -> DataFrame:
    """Return each retired concept's final replacement, following the lowest successor ID."""
    successors_df = (
        _links(relationships_df, REPLACED_BY)
        .groupBy("source")
        .agg(F.min("target").alias("target"))
    )
    return resolve_chains(successors_df).select(
        col("source").alias("concept_id"),
        col("target").alias("final_concept_id"),
        col("hops").cast("int"),
        "loops",
    )


def build_concept_tree(
    concepts_df: DataFrame, relationships_df: DataFrame, ancestors_df: DataFrame
) -> DataFrame:
    """Return each clinical concept's lowest-ID parent and the resulting root, depth and path.

    Parents come from "Is a" relationships and direct ancestors, and may be in any domain. Duplicate
    concept IDs keep the earliest line. The path is null if the parent chain contains a cycle.
    """
    first_row = F.min(struct("line_no", "concept_name", "domain_id"))
    deduped_df = materialize(
        concepts_df.dropna(subset="concept_id")
        .groupBy("concept_id")
        .agg(
            first_row["concept_name"].alias("concept_name"),
            first_row["domain_id"].alias("domain_id"),
        )
    )
    direct_ancestors_df = ancestors_df.filter(col("min_levels_of_separation") == 1)
    edges_df = _links(relationships_df, IS_A).union(
        direct_ancestors_df.select("descendant_concept_id", "ancestor_concept_id")
    )
    names_df = deduped_df.select("concept_id", "concept_name").toDF("target", "name")
    parents_df = materialize(
        lookup_join(
            edges_df.filter(col("source") != col("target")),
            names_df,
            ["target"],
            "inner",
        )
        .groupBy("source")
        .agg(F.min("target").alias("target"), min_by("name", "target").alias("name"))
    )
    paths_df = resolve_chains(
        parents_df, mark=concat_ws("", "name", lit(PATH_SEPARATOR))
    )
    has_root = ~col("loops").eqNullSafe(True)
    return (
        deduped_df.filter(
            col("domain_id").isin(*(table.domain for table in EVENT_TABLES.values()))
        )
        .join(
            parents_df.toDF("concept_id", "parent_concept_id", "name"),
            "concept_id",
            "left",
        )
        .join(paths_df.withColumnRenamed("source", "concept_id"), "concept_id", "left")
        .select(
            *deduped_df.columns,
            "parent_concept_id",
            when(has_root, coalesce("target", "concept_id")).alias("root_concept_id"),
            when(has_root, zeroifnull("hops")).cast("int").alias("depth"),
            when(has_root, concat_ws("", "trail", "concept_name")).alias(
                "concept_path"
            ),
        )
    )
