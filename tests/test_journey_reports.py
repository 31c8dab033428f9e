"""Goals and copies of journeys that real loads rarely hold (all rows made up for the tests)."""

from __future__ import annotations

from builders import AGENCIES, END_STATES, REGIONS, T, journey, participant, write_tables

from padrino.operators import quality
from padrino.plans import reports
from padrino.sources.tables import Tables

DRIVERS = [{"sk_driver": 1, "id_driver": "a1"}]


def test_each_goal_of_an_applicant_is_reached_at_its_own_journey(spark, tmp_path):
    base = write_tables(
        spark, str(tmp_path / "in"),
        referral_participants=[participant(conditions_required_do=k) for k in (1, 3, 5)],
        ops_fac_journey=[journey(i, 1, T(2024, 1, 20 + i, 12, 0)) for i in range(1, 5)],
        ops_dim_driver=DRIVERS, ops_dim_region=REGIONS, ops_dim_end_state=END_STATES, ops_dim_agency=AGENCIES,
    )
    got = sorted((r.goal_reached_local, r.days_to_goal) for r in reports.time_to_goal(spark, base).collect())
    assert got == [(T(2024, 1, 21, 7, 0), 1.0), (T(2024, 1, 23, 7, 0), 3.0)]


def test_copies_with_swapped_nulls_conflict(spark, tmp_path):
    row = journey(1, 1, T(2024, 1, 21, 12, 0))
    swapped = [row | {"fk_agency_id": 5, "fk_region_id": None}, row | {"fk_agency_id": None, "fk_region_id": 5}]
    same = journey(2, 1, T(2024, 1, 22, 12, 0)) | {"fk_agency_id": None}
    base = write_tables(spark, str(tmp_path / "in"), ops_fac_journey=[*swapped, same, same])
    tables = Tables(spark, base)
    assert {tuple(r) for r in quality.journey_copy_stats(tables).collect()} == {(1, 2, False), (2, 2, True)}
    assert [r.sk_journey for r in quality.clean_journeys(tables).collect()] == [2]


def test_differing_copies_of_a_journey_count_once(spark, tmp_path):
    row = journey(1, 1, T(2024, 1, 21, 12, 0))
    later = journey(1, 1, T(2024, 1, 22, 12, 0)) | {"fk_agency_id": -1}
    base = write_tables(
        spark, str(tmp_path / "in"), ops_fac_journey=[row, later],
        ops_dim_driver=DRIVERS, ops_dim_region=REGIONS, ops_dim_end_state=END_STATES, ops_dim_agency=AGENCIES,
    )
    assert [r.local_start for r in reports.journey_local_times(spark, base).collect()] == [T(2024, 1, 21, 7, 0)]
    assert [r.dropoffs for r in reports.driver_daily_dropoffs(spark, base).collect()] == [1]
    assert [r.dropoffs for r in reports.strange_rate_by_agency(spark, base).collect()] == [1]
