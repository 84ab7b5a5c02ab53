"""Tests that compare incidence rates with a day-by-day count. All person data is synthetic."""

from datetime import date, timedelta
from random import Random

import pytest

from chartloom.analytics.incidence import compute_incidence_rates

COHORT_SCHEMA = "cohort_definition_id int, subject_id long, cohort_start_date date, cohort_end_date date"
CONDITION_SCHEMA = "person_id long, condition_concept_id int, condition_start_date date"


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2020, 1, 1) + timedelta(offset)


def collect_incidence_rates(
    spark, entries: list[tuple], conditions: list[tuple], **options
) -> dict:
    cohort_df = spark.createDataFrame(
        [(c, p, day(start), day(end)) for c, p, start, end in entries], COHORT_SCHEMA
    )
    conditions_df = spark.createDataFrame(
        [(p, c, day(d)) for p, c, d in conditions], CONDITION_SCHEMA
    )
    return {
        row[:2]: row[2:]
        for row in compute_incidence_rates(
            cohort_df, conditions_df, **options
        ).collect()
    }


def test_computes_persons_at_risk_and_time_at_risk(spark):
    # One person per scenario, in order: onset after 10 days, onset at cohort entry, onset on the
    # last day at risk, onset a day later, no onset in 20 days, no follow-up, null end, null start.
    end_days = [900, 900, 900, 900, 120, 100, None]
    entries = [(1, person, 100, end) for person, end in enumerate(end_days)] + [
        (1, 7, None, 900)
    ]
    onsets = [
        (0, 5, 110),
        (0, 5, 300),
        (1, 5, 100),
        (1, 5, 150),
        (2, 5, 465),
        (3, 5, 466),
    ]
    ignored_conditions = [
        (4, 0, 110),
        (4, None, 110),
        (4, 5, None),
        (None, 5, 110),
        (1, 6, 50),
    ]
    person_days = 10 + 365 + 365 + 20 + 365
    assert collect_incidence_rates(spark, entries, onsets + ignored_conditions) == {
        (1, 5): pytest.approx(
            (5, person_days, 2, 0.4, 2 / (person_days / 365.25) * 1_000)
        )
    }
    assert (
        collect_incidence_rates(spark, [], onsets)
        == collect_incidence_rates(spark, entries, [])
        == {}
    )


def test_rates_match_brute_force_count_with_one_person_in_all_cohorts(
    spark, as_if_large
):
    rng = Random(0)
    members = {(c, p) for c in range(100) for p in (0, *rng.sample(range(40), 4))}
    entries = [(*member, *sorted(rng.choices(range(60), k=2))) for member in members]
    conditions = [(rng.randrange(40), rng.randint(1, 6), n % 60) for n in range(150)]
    conditions += [(0, concept, 8 * concept) for concept in range(1, 7)]

    expected = {}
    for cohort, person, start, end in entries:
        for outcome in range(1, 7):
            onset = min(
                (d for p, c, d in conditions if (p, c) == (person, outcome)),
                default=999,
            )
            days_at_risk = [
                d for d in range(start + 1, start + 21) if d <= min(end, onset)
            ]
            person_counts = (
                bool(days_at_risk),
                len(days_at_risk),
                onset in days_at_risk,
            )
            running_totals = expected.get((cohort, outcome), (0, 0, 0))
            expected[cohort, outcome] = tuple(
                map(sum, zip(running_totals, person_counts))
            )
    actual = collect_incidence_rates(spark, entries, conditions, risk_days=20)
    assert {key: row[:3] for key, row in actual.items()} == {
        k: n for k, n in expected.items() if n[2]
    }
