"""Plans read what the jobs left behind; outputs are found by name; streams count every journey."""

from __future__ import annotations

import pytest
from builders import AGENCIES, END_STATES, REGIONS, T, journey, participant, write_tables
from pyspark.sql import functions as F

from padrino.plans import core, jobs, reports, streams
from padrino.plans.state import ProgrammeState
from padrino.sources import schemas
from padrino.sources.tables import Tables

NOW = "2024-02-10 06:00:00"
DRIVERS = [{"sk_driver": i, "id_driver": f"a{i}", "ds_name": "Ana", "ds_surname": None, "fk_applicant_id": None} for i in (1, 2)]
DIMENSIONS = {"ops_dim_region": REGIONS, "ops_dim_end_state": END_STATES, "ops_dim_agency": AGENCIES, "ops_dim_driver": DRIVERS}


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def frame(spark, name: str, of: list[dict]):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in of], schema)


@pytest.fixture
def base(spark, tmp_path) -> str:
    done = [journey(i, 1, T(2024, 1, 21 + i, 12)) for i in range(3)]
    return write_tables(spark, str(tmp_path / "in"), referral_participants=[participant()], ops_fac_journey=done, **DIMENSIONS)


def test_reports_and_outputs_follow_the_jobs(spark, base, tmp_path):
    state = str(tmp_path / "state")
    assert rows(reports.state_distribution(spark, base, state_dir=state)) == rows(reports.state_distribution(spark, base))
    jobs.refresh_job(spark, base, NOW, state_dir=state)
    assert [r.state for r in reports.state_distribution(spark, base).collect()] == ["on_time"]
    assert [r.state for r in reports.state_distribution(spark, base, state_dir=state).collect()] == ["achieved"]
    assert core.bonus_requests(spark, base, NOW, state_dir=state).count() == 2
    st = ProgrammeState(spark, base, state)
    profiles = st.output("profiles")
    assert profiles.count() == 2 and {r.run for r in profiles.collect()} == {"refresh-2024-02-10T060000"}
    jobs.pay_job(spark, base, NOW, state_dir=state)
    assert reports.payee_statement(spark, base, state_dir=state).count() == 2
    # The rerun pays nothing, yet its totals still tell what this day's run paid.
    assert jobs.pay_job(spark, base, NOW, state_dir=state).count() == 0
    assert st.output("payment_totals").first().bonus_legs == 2
    with pytest.raises(FileNotFoundError):
        st.output("cohort")


def test_a_plan_takes_replaced_tables(spark, base):
    other = frame(spark, "referral_participants", [participant(state="expired")])
    tables = Tables(spark, base).override("referral_participants", other)
    assert [r.state for r in reports.state_distribution(spark, tables).collect()] == ["expired"]


def test_streams_count_journeys_from_before_an_enrolment(spark, tmp_path):
    base, state = str(tmp_path / "in"), str(tmp_path / "state")
    early = [journey(i, d, T(2024, 1, 21 + i % 10, 12)) for d in (1, 2) for i in range(10 * d, 10 * d + 3)]
    write_tables(spark, base, referral_participants=[participant()], ops_fac_journey=early, **DIMENSIONS)
    streams.streaming_progress(spark, base, state_dir=state)
    assert streams.streaming_goal_reached(spark, base, state_dir=state).count() == 1
    # Then come a late row, a repeated row and one more applicant, with two referrers.
    late = [{**journey(99, 1, T(2024, 1, 20, 13)), "tm_loaded_utc_at": T(2024, 3, 28)}, early[0]]
    frame(spark, "ops_fac_journey", late).write.mode("append").parquet(f"{base}/ops_fac_journey.parquet")
    people = [participant(), participant(applicant_id="a2"), participant(applicant_id="a2", godfather_id="g2")]
    tables = Tables(spark, base).override("referral_participants", frame(spark, "referral_participants", people))
    assert rows(streams.streaming_progress(spark, tables, state_dir=state)) == rows(core.journey_progress(spark, tables))
    reached = streams.streaming_goal_reached(spark, tables, state_dir=state)
    assert rows(reached) == rows(reports.time_to_goal(spark, tables)) and reached.count() == 2
    told = spark.read.parquet(f"{state}/goal_reached/messages/*").where(F.col("applicant_id") == "a1")
    assert told.count() == 1
