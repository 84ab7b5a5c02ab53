"""Fuzzy matching on item names, to cluster spelling variants and suggest concepts."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    min_by,
    replace,
    row_number,
    struct,
    upper,
)

from chartloom.operators.edit_distance import find_edges_within_two_edits
from chartloom.operators.graphs import connected_components
from chartloom.operators.joins import lookup_join
from chartloom.operators.trigrams import find_similar_names
from chartloom.runtime.scratch import materialize
from chartloom.runtime.steps import run_steps
from chartloom.sources.records import has

SUGGESTIONS_PER_CODE = 3
MIN_SIMILARITY = Fraction(2, 5)
STANDARD_CONCEPT_FLAG = "S"


def _most_frequent(col_name: str) -> Column:
    """Return the ``col_name`` value with the highest ``use_count``; ties go to the smallest."""
    return F.min(struct(-col("use_count"), col_name))[col_name]


def cluster_spelling_variants(lines: DataFrame) -> DataFrame:
    """Cluster item names on uncoded lines by transitively linking names within edit distance 2.

    Case and spaces are ignored. Each cluster is named after its most frequent spelling.
    """
    normalized_name = upper(replace("item_name", lit(" "), lit(""))).alias("name")
    name_counts = materialize(
        lines.filter(has("pt", "item_name") & col("code").isNull())
        .groupBy(normalized_name)
        .agg(count("*").alias("use_count"))
    )
    components = connected_components(
        find_edges_within_two_edits(name_counts.select("name"))
    )
    members = name_counts.join(
        components.toDF("name", "component"), "name", "left"
    ).withColumn("component", coalesce("component", "name"))
    clusters = members.groupBy("component").agg(
        _most_frequent("name").alias("group_name"),
        count("*").alias("group_size"),
        F.sum("use_count").alias("group_use_count"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        col("name").alias("name_key"),
        "use_count",
        "group_name",
        "group_size",
        "group_use_count",
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[Column], limit: int
) -> DataFrame:
    """Rank and keep the top ``limit`` rows per group. Spark applies the limit before shuffling."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("suggestion_rank", rank).filter(
        col("suggestion_rank") <= limit
    )


def suggest_concepts(
    lines: DataFrame,
    concepts_df: DataFrame,
    limit: int = SUGGESTIONS_PER_CODE,
    min_similarity: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Suggest standard concepts for each code by similarity to its most frequent item name.

    Names are deduplicated on both sides before comparison. Ties go to the lower concept ID, so
    among concepts that share a name only the ``limit`` lowest IDs can ever be suggested.
    """
    code_names = (
        lines.filter(has("item_name"))
        .groupBy("code", "item_name")
        .agg(count("*").alias("use_count"))
        .groupBy("code")
        .agg(lower(_most_frequent("item_name")).alias("name"))
    )
    standard_concepts = (
        concepts_df.filter(has("concept_id", "concept_name"))
        .filter(col("standard_concept") == STANDARD_CONCEPT_FLAG)
        .groupBy("concept_id")
        .agg(lower(min_by("concept_name", "line_no")).alias("name"))
    )
    candidates = _top_n_per_group(
        standard_concepts, "name", [asc("concept_id")], limit
    ).select("name", "concept_id")
    code_names, candidates = run_steps(
        lines.sparkSession,
        {
            "code names": partial(materialize, code_names),
            "concept names": partial(materialize, candidates),
        },
    ).values()

    pairs = find_similar_names(code_names, candidates, min_similarity)
    matches = lookup_join(
        pairs, candidates.withColumnRenamed("name", "candidate"), ["candidate"], "inner"
    )
    ranked = _top_n_per_group(
        matches, "query", [desc("similarity"), asc("concept_id")], limit
    )
    return lookup_join(
        code_names.withColumnRenamed("name", "query"), ranked, ["query"], "inner"
    ).select("code", "suggestion_rank", "concept_id", "similarity")
