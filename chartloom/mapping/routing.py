"""Route charge lines to clinical domains and convert them to events.

A line is routed to Drug by its own fee class. It is routed to the other domains by its code, using
either the claim map or the code's classes in the code master. A line can match several domains,
or none.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    row_number,
    size,
    trim,
    upper,
    when,
    xxhash64,
)

from chartloom.functions.parsing import as_integer
from chartloom.mapping.code_maps import CONCEPT_ID_COLUMNS, CodeMaps
from chartloom.model import concepts
from chartloom.operators.frames import repartition_by_key
from chartloom.operators.hot_keys import detect_hot_keys, estimate_num_partitions
from chartloom.operators.joins import lookup_join
from chartloom.sources.extract import Extract
from chartloom.sources.records import (
    DRUG_FEE_CLASS,
    LINE_KEY,
    MATERIAL_FEE_CLASS,
    filter_complete_keys,
    has,
)

# Insurance and revenue classes that the code master assigns to treatments and operations.
PROCEDURE_INSURANCE_CLASSES = (26, 27)
PROCEDURE_REVENUE_CLASSES = (9, 10)
# Insurance or revenue class that routes a code to both Measurement and Observation.
TEST_CLASS = 9999

_EVENT_COLUMNS = (
    "domain",
    *LINE_KEY,
    "map_index",
    "code",
    *CONCEPT_ID_COLUMNS,
    "line_count",
    "entry",
)


def _code_master_predicates() -> dict[str, Column]:
    """Return each domain's predicate on code master rows. A null fee class never matches."""
    ins_class, rev_class, fee_class = map(col, ("ins_class", "rev_class", "fee_class"))
    is_treatment = ins_class.isin(*PROCEDURE_INSURANCE_CLASSES) | rev_class.isin(
        *PROCEDURE_REVENUE_CLASSES
    )
    is_test = ((ins_class == TEST_CLASS) | (rev_class == TEST_CLASS)) & (
        fee_class != DRUG_FEE_CLASS
    )
    return {
        concepts.PROCEDURE: is_treatment
        & ~fee_class.isin(DRUG_FEE_CLASS, MATERIAL_FEE_CLASS),
        # Exclude the empty code, or every in-house item would be routed to Device.
        concepts.DEVICE: (fee_class == MATERIAL_FEE_CLASS) & (col("code") != ""),
        concepts.MEASUREMENT: is_test,
        concepts.OBSERVATION: is_test,
    }


def build_code_routes(code_master_df: DataFrame, maps: CodeMaps) -> DataFrame:
    """Build one route per domain and code, flagged as matched ``by_map``, ``by_master`` or both."""
    rules = _code_master_predicates()
    map_routes_df = (
        maps.valid_claims()
        .filter(col("domain").isin(*rules))
        .select("domain", "code", lit(True).alias("mapped"))
    )
    matched_domains = array_compact(
        array(*(when(rule, domain) for domain, rule in rules.items()))
    )
    master_routes_df = (
        code_master_df.filter(has("claim_code"))
        .select(
            upper(trim("claim_code")).alias("code"),
            *(
                as_integer(name).alias(name)
                for name in ("ins_class", "rev_class", "fee_class")
            ),
        )
        .select(explode(matched_domains), "code", lit(False))
    )
    return (
        map_routes_df.union(master_routes_df)
        .groupBy("domain", "code")
        .agg(
            bool_or("mapped").alias("by_map"),
            bool_or(~col("mapped")).alias("by_master"),
        )
    )


@dataclass(frozen=True)
class DomainRouter:
    """Converts typed charge lines to domain events. All methods but ``events`` support streams."""

    routes: DataFrame
    concept_pairs: DataFrame

    @classmethod
    def of(cls, extract: Extract, maps: CodeMaps | None = None) -> DomainRouter:
        maps = maps or CodeMaps.of(extract)
        return cls(
            build_code_routes(extract["code_master"], maps), maps.concept_pairs()
        )

    def with_domains(
        self, lines_df: DataFrame, domains: Collection[str] = concepts.LINE_DOMAINS
    ) -> DataFrame:
        """Add an array of matching ``domains`` to each line and drop lines with incomplete keys."""
        matched_domains = array()
        if non_drug_domains := sorted(set(domains) - {concepts.DRUG}):
            routes_df = (
                self.routes.filter(col("domain").isin(non_drug_domains))
                .groupBy(col("code").alias("route_code"))
                .agg(collect_set("domain").alias("domains"))
            )
            lines_df = lookup_join(lines_df, routes_df, ["route_code"])
            matched_domains = coalesce("domains", matched_domains)
        if concepts.DRUG in domains:
            is_drug = col("fee_class") == DRUG_FEE_CLASS
            matched_domains = when(
                is_drug, array_append(matched_domains, concepts.DRUG)
            ).otherwise(matched_domains)
        return filter_complete_keys(
            lines_df.withColumn("domains", matched_domains), *LINE_KEY
        )

    def route(
        self, lines_df: DataFrame, domains: Collection[str] = concepts.LINE_DOMAINS
    ) -> DataFrame:
        """Explode to one row per line and ``domain``. An empty ``code`` is output as ''."""
        return (
            self.with_domains(lines_df, domains)
            .filter(size("domains") > 0)
            .withColumns({"domain": explode("domains"), "code": col("route_code")})
        )

    def with_concepts(self, routed_df: DataFrame) -> DataFrame:
        """Join each routed row to all concepts for its code; unmapped rows get concept 0."""
        pairs_df = self.concept_pairs.select("domain", "code", *CONCEPT_ID_COLUMNS)
        return lookup_join(routed_df, pairs_df, ["domain", "code"]).fillna(
            concepts.NO_MATCH, "concept_id"
        )

    def events(
        self,
        lines_df: DataFrame,
        domains: Collection[str] = concepts.LINE_DOMAINS,
        lone: DataFrame | None = None,
    ) -> DataFrame:
        """Build events from charge lines, keyed by ``domain``, line key and ``map_index``.

        Lines are deduplicated by key and code before the fan-out: ``line_count`` is the group size,
        and ``entry`` is the earliest raw entry. Deduplication and numbering share one shuffle by
        key. Only hot keys are pre-aggregated on the map side, which takes two shuffles.

        ``lone`` holds additional lines whose keys are known to be unique. They skip the shuffle,
        and the few rows left in ``lines_df`` are then always pre-aggregated on the map side.
        """
        routed_df = self.route(lines_df, domains)
        if lone is not None:
            unique_key_events_df = self._lone_events(self.route(lone, domains))
            return unique_key_events_df.union(self._collapsed_events(routed_df))
        key_hash = xxhash64(*LINE_KEY)
        hot_keys = detect_hot_keys(lines_df, when(has(*LINE_KEY), key_hash)).keys() - {
            None
        }
        non_skewed_df = (
            routed_df.filter(~key_hash.isin(*hot_keys)) if hot_keys else routed_df
        )
        events_df = self._collapsed_events(
            repartition_by_key(
                non_skewed_df, estimate_num_partitions(lines_df), *LINE_KEY, "domain"
            )
        )
        if hot_keys:
            events_df = events_df.union(
                self._collapsed_events(routed_df.filter(key_hash.isin(*hot_keys)))
            )
        return events_df

    def _lone_events(self, routed_df: DataFrame) -> DataFrame:
        """Build events for unique-key lines; ``map_index`` is the concept's rank for its code."""
        code_window = Window.partitionBy("domain", "code").orderBy(*CONCEPT_ID_COLUMNS)
        pairs_df = self.concept_pairs.select(
            "domain",
            "code",
            *CONCEPT_ID_COLUMNS,
            row_number().over(code_window).alias("map_index"),
        )
        return (
            lookup_join(routed_df, pairs_df, ["domain", "code"])
            .fillna({"concept_id": concepts.NO_MATCH, "map_index": 1})
            .withColumn("line_count", lit(1).cast("bigint"))
            .select(*_EVENT_COLUMNS)
        )

    def _collapsed_events(self, routed_df: DataFrame) -> DataFrame:
        deduplicated_df = routed_df.groupBy(*LINE_KEY, "domain", "code").agg(
            count("*").alias("line_count"), F.min("entry").alias("entry")
        )
        key_window = Window.partitionBy(*LINE_KEY, "domain").orderBy(
            *CONCEPT_ID_COLUMNS, "code"
        )
        return (
            self.with_concepts(deduplicated_df)
            .withColumn("map_index", row_number().over(key_window))
            .select(*_EVENT_COLUMNS)
        )
