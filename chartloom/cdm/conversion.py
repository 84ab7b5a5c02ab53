"""Convert an extract in one pass: assign the IDs the requested tables need, then build the rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartloom.billing.allocation import lines_in_units
from chartloom.cdm.conditions import build_conditions
from chartloom.cdm.cost import costs
from chartloom.cdm.ids import (
    EVENT_IDS,
    MEASUREMENT_IDS,
    PERSON_IDS,
    PROVIDER_IDS,
    SHARED_KEY_BUILDERS,
    VISIT_IDS,
)
from chartloom.cdm.line_events import build_line_event_rows, with_line_details
from chartloom.cdm.links import ForeignKeyResolver, group_visits_by_patient
from chartloom.cdm.measurements import (
    get_first_readings,
    union_measurement_events,
    build_measurements,
)
from chartloom.cdm.notes import build_notes
from chartloom.cdm.periods import build_periods_from_visit_dates
from chartloom.cdm.person import persons
from chartloom.cdm.provider import providers
from chartloom.cdm.visits import build_visit_occurrences
from chartloom.mapping.code_maps import CodeMaps
from chartloom.mapping.routing import DomainRouter
from chartloom.model import concepts
from chartloom.model.tables import EVENT_TABLES
from chartloom.operators.hot_keys import is_small, estimate_num_partitions
from chartloom.operators.id_map import IdMap
from chartloom.operators.repeats import split_by_repeats
from chartloom.runtime.scratch import materialize
from chartloom.runtime.steps import run_steps
from chartloom.sources.extract import Extract
from chartloom.sources.records import LINE_KEY, line_key_hash, typed_lines
from chartloom.sources.warehouse import Warehouse

_ID_MAPS_BY_TABLE = {
    "provider": (PROVIDER_IDS,),
    "person": (PERSON_IDS,),
    "visit_occurrence": tuple(SHARED_KEY_BUILDERS),
    "observation_period": (PERSON_IDS,),
    "condition_occurrence": tuple(SHARED_KEY_BUILDERS),
    "drug_exposure": (*SHARED_KEY_BUILDERS, EVENT_IDS[concepts.DRUG]),
    "procedure_occurrence": (*SHARED_KEY_BUILDERS, EVENT_IDS[concepts.PROCEDURE]),
    "device_exposure": (*SHARED_KEY_BUILDERS, EVENT_IDS[concepts.DEVICE]),
    "measurement": (*SHARED_KEY_BUILDERS, EVENT_IDS[concepts.MEASUREMENT]),
    "observation": (*SHARED_KEY_BUILDERS, EVENT_IDS[concepts.OBSERVATION]),
    "cost": tuple(EVENT_IDS.values()),
    "note": (PERSON_IDS, VISIT_IDS),
}
# The source tables each ID map is built from, plus any additional ones each CDM table reads.
_SOURCE_DEPENDENCIES = {
    PERSON_IDS: "patients",
    PROVIDER_IDS: "patients encounters diagnoses charge_lines",
    VISIT_IDS: "encounters",
    **dict.fromkeys(EVENT_IDS.values(), "charge_lines code_master"),
    MEASUREMENT_IDS: "charge_lines code_master lab_results",
    "provider": "staff_accounts",
    "observation_period": "encounters",
    "measurement": "lab_devices",
    "cost": "encounters receipts",
    "note": "clinical_notes",
}


def get_required_sources(tables: Collection[str]) -> set[str]:
    """Return the source tables required to load the given CDM ``tables``."""
    dependencies = (
        _SOURCE_DEPENDENCIES.get(output, "")
        for output in (*tables, *get_required_id_maps(tables))
    )
    return {"code_maps", *" ".join(dependencies).split()}


def get_required_id_maps(tables: Iterable[str]) -> set[IdMap]:
    return {id_map for table in tables for id_map in _ID_MAPS_BY_TABLE[table]}


def build_charge_events(
    extract: Extract, maps: CodeMaps, domains: Collection[str], keys_only: bool = False
) -> DataFrame:
    """Build the events for ``domains`` from charge lines.

    ``keys_only`` skips selecting each event's earliest entered line, which halves the work.
    Otherwise entire raw lines must be compared, so only lines with duplicate keys are shuffled.
    """
    router = DomainRouter.of(extract, maps)
    lines = extract["charge_lines"]
    if keys_only:
        return router.events(typed_lines(lines), domains).select(
            "domain", *LINE_KEY, "map_index"
        )
    unique_df, remaining_df = split_by_repeats(lines, line_key_hash())
    unique_df = None if unique_df is None else typed_lines(unique_df)
    return with_line_details(
        router.events(typed_lines(remaining_df), domains, unique_df)
    )


def build_domain_events(
    extract: Extract, maps: CodeMaps, domains: Collection[str], keys_only: bool = False
) -> dict[IdMap, DataFrame]:
    """Return the output of ``build_charge_events`` and the device readings, keyed by ID map.

    Both are materialized because they are read several times. Spark would also otherwise estimate
    the size of the unpivoted readings from the far fewer device runs and might broadcast them.
    """

    def route_charge_lines() -> DataFrame:
        return materialize(
            build_charge_events(extract, maps, domains, keys_only), ["domain"]
        )

    def unpivot_readings() -> DataFrame:
        readings = get_first_readings(extract["lab_results"])
        return materialize(readings.drop("value") if keys_only else readings)

    steps = {"routing": route_charge_lines}
    if concepts.MEASUREMENT in domains:
        steps["readings"] = unpivot_readings
    results = run_steps(extract.spark, steps)
    events = {
        EVENT_IDS[domain]: results["routing"]
        .filter(col("domain") == domain)
        .drop("domain")
        for domain in domains
    }
    if "readings" in results:
        events[MEASUREMENT_IDS] = union_measurement_events(
            results["readings"], events[MEASUREMENT_IDS]
        )
    return events


def _get_id_map_domains(id_maps: Collection[IdMap]) -> list[str]:
    return [domain for domain, id_map in EVENT_IDS.items() if id_map in id_maps]


@dataclass(frozen=True)
class CdmBuilder:
    """Builds CDM tables. ``keyed`` holds the shared ID maps and each domain's events with IDs."""

    extract: Extract
    maps: CodeMaps
    keyed: Mapping[IdMap, DataFrame]
    billed_lines: DataFrame | None = None
    visit_lists: DataFrame | None = None

    @classmethod
    def for_tables(
        cls,
        extract: Extract,
        warehouse: Warehouse,
        tables: Collection[str],
        maps: CodeMaps | None = None,
    ) -> CdmBuilder:
        """Create a builder for ``tables``, assigning and persisting the IDs they need.

        If the cost table is requested, lines are matched to their billing units concurrently.
        """
        id_maps = get_required_id_maps(tables)
        keys_only = EVENT_TABLES.keys().isdisjoint(tables)
        with_ids = partial(cls.with_ids, keys_only=keys_only, buckets_on_demand=True)
        steps = {"ids": partial(with_ids, extract, warehouse, id_maps, maps)}
        if "cost" in tables:
            steps["billing units"] = partial(lines_in_units, extract)
        results = run_steps(extract.spark, steps)
        return replace(
            results["ids"], billed_lines=results.get("billing units")
        ).with_visit_lists()

    @classmethod
    def with_ids(
        cls,
        extract: Extract,
        warehouse: Warehouse,
        id_maps: Collection[IdMap],
        maps: CodeMaps | None = None,
        keys_only: bool = False,
        buckets_on_demand: bool = False,
    ) -> CdmBuilder:
        """Add the extract's new keys to the warehouse's ``id_maps`` and create a builder from them.

        ``keys_only`` events are sufficient for the cost table, but not for the event tables.
        ``buckets_on_demand`` is passed to ``IdMap.assign`` for the event ID maps.
        """
        maps = maps or CodeMaps.of(extract)
        keyed: dict[IdMap, DataFrame] = {}

        def assign_shared_ids(id_map: IdMap) -> None:
            keyed[id_map] = id_map.extend(
                warehouse, SHARED_KEY_BUILDERS[id_map](extract)
            )

        def assign_event_ids(id_map: IdMap, events: DataFrame) -> None:
            keyed[id_map] = id_map.assign(
                warehouse, events, estimate_num_partitions(events), buckets_on_demand
            )

        def route_events_and_assign_ids() -> None:
            events = build_domain_events(
                extract, maps, _get_id_map_domains(id_maps), keys_only
            )
            run_steps(
                extract.spark,
                {
                    id_map.name: partial(assign_event_ids, id_map, events[id_map])
                    for id_map in events
                },
            )

        steps = (
            {"events": route_events_and_assign_ids}
            if _get_id_map_domains(id_maps)
            else {}
        )
        for id_map in SHARED_KEY_BUILDERS:
            if id_map in id_maps:
                steps[id_map.name] = partial(assign_shared_ids, id_map)
        run_steps(extract.spark, steps)
        return cls(extract, maps, keyed)

    @classmethod
    def with_stored_ids(
        cls,
        extract: Extract,
        warehouse: Warehouse,
        tables: Collection[str],
        maps: CodeMaps,
    ) -> CdmBuilder:
        """Create a builder from the stored ID maps, read-only. Unmapped keys produce no rows."""
        id_maps = get_required_id_maps(tables)
        keyed = {
            id_map: warehouse.read(id_map.name)
            for id_map in id_maps & SHARED_KEY_BUILDERS.keys()
        }
        if domains := _get_id_map_domains(id_maps):
            for id_map, events in build_domain_events(extract, maps, domains).items():
                keyed[id_map] = id_map.recall(warehouse, events)
        return cls(extract, maps, keyed).with_visit_lists()

    @classmethod
    def draft(cls, extract: Extract, id_maps: Collection[IdMap]) -> CdmBuilder:
        """Create a draft builder that uses source keys as placeholder IDs and persists nothing.

        Apart from the IDs, the rows match those of a real load. Checks and studies that never
        output an ID avoid the sort needed to assign dense IDs.
        """
        maps = CodeMaps.of(extract)
        dfs = {
            id_map: build_keys(extract)
            for id_map, build_keys in SHARED_KEY_BUILDERS.items()
            if id_map in id_maps
        }
        domains = _get_id_map_domains(id_maps)
        if len(domains) > 1 or concepts.MEASUREMENT in domains:
            dfs.update(build_domain_events(extract, maps, domains))
        elif domains:
            # A single table's events are read only once, so keep them lazy to allow column pruning.
            dfs[EVENT_IDS[domains[0]]] = build_charge_events(extract, maps, domains)
        return cls(
            extract, maps, {id_map: id_map.stand_in(dfs[id_map]) for id_map in dfs}
        )

    def with_person_ids(self, warehouse: Warehouse) -> CdmBuilder:
        """Return this draft with the warehouse's real person IDs, for results that include them."""
        person_ids = PERSON_IDS.extend(
            warehouse, SHARED_KEY_BUILDERS[PERSON_IDS](self.extract)
        )
        return replace(self, keyed={**self.keyed, PERSON_IDS: person_ids})

    def with_written_keys(self) -> CdmBuilder:
        """Return this draft with its shared keys materialized to avoid recomputing them per table."""
        shared_maps = [id_map for id_map in SHARED_KEY_BUILDERS if id_map in self.keyed]
        steps = {
            m.name: partial(materialize, self.keyed[m].select(*m.key))
            for m in shared_maps
        }
        materialized = run_steps(self.extract.spark, steps)
        keyed = {
            id_map: id_map.stand_in(materialized[id_map.name]) for id_map in shared_maps
        }
        return replace(self, keyed={**self.keyed, **keyed}).with_visit_lists()

    def with_visit_lists(self) -> CdmBuilder:
        """Materialize a large visit map grouped by patient, saving one shuffle per linked table."""
        if (visits := self.keyed.get(VISIT_IDS)) is None or is_small(visits):
            return self
        return replace(self, visit_lists=materialize(group_visits_by_patient(visits)))

    @property
    def links(self) -> ForeignKeyResolver:
        visits = self.keyed.get(VISIT_IDS)
        providers = self.keyed.get(PROVIDER_IDS)
        return ForeignKeyResolver(
            self.keyed[PERSON_IDS], visits, providers, visit_lists=self.visit_lists
        )

    @property
    def events(self) -> dict[str, DataFrame]:
        return {
            domain: self.keyed[EVENT_IDS[domain]]
            for domain in _get_id_map_domains(self.keyed)
        }

    def rows(self, table: str) -> DataFrame:
        """Build the rows of ``table``, keeping the source keys alongside the CDM columns.

        Periods, conditions, costs and notes have no ID map; their IDs are assigned on write.
        """
        extract, maps = self.extract, self.maps
        match table:
            case "provider":
                return providers(self.keyed[PROVIDER_IDS], extract["staff_accounts"])
            case "person":
                return persons(extract["patients"], self.links)
            case "visit_occurrence":
                return build_visit_occurrences(extract["encounters"], maps, self.links)
            case "observation_period":
                return build_periods_from_visit_dates(extract["encounters"], self.links)
            case "condition_occurrence":
                return build_conditions(extract["diagnoses"], maps, self.links)
            case "measurement":
                events = self.events[concepts.MEASUREMENT]
                return build_measurements(
                    events, extract["lab_devices"], maps, self.links
                )
            case "cost":
                lines = (
                    lines_in_units(extract)
                    if self.billed_lines is None
                    else self.billed_lines
                )
                return costs(lines, self.events, extract["receipts"])
            case "note":
                return build_notes(extract["clinical_notes"], self.links)
            case _:
                event_table = EVENT_TABLES[table]
                return build_line_event_rows(
                    event_table, self.events[event_table.domain], self.links
                )
