"""Counts kept from arriving rows equal a full recount, and ledger streams see new legs (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from builders import AGENCIES, END_STATES, REGIONS, T, journey, participant, write_tables

from padrino.plans import core, jobs, streams
from padrino.sources import schemas
from padrino.sources.tables import Tables

DRIVERS = [{"sk_driver": i, "id_driver": f"a{i}", "ds_name": "Ana"} for i in (1, 2, 3)]
DIMENSIONS = {"ops_dim_region": REGIONS, "ops_dim_end_state": END_STATES, "ops_dim_agency": AGENCIES, "ops_dim_driver": DRIVERS}
DEADLINE = T(2024, 2, 14, 7, 0, 1)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def land(spark, base: str, name: str, of: list[dict]) -> None:
    """One more load of a table."""
    schema = schemas.TABLES[name]
    data = [tuple(r.get(c) for c in schema.fieldNames()) for r in of]
    spark.createDataFrame(data, schema).write.mode("append").parquet(f"{base}/{name}.parquet")


def alert(sk: int, text: str | None = "trip_distance_too_short", source: str | None = None) -> dict:
    return {"fk_journey_id": sk, "ds_alerts": text, "ds_pricing_source": source}


def test_counts_follow_late_and_repeated_rows(spark, tmp_path):
    base, state = str(tmp_path / "in"), str(tmp_path / "state")
    people = [
        participant(),
        participant(dateline_dttm=T(2024, 1, 25)),
        participant(applicant_id="a2", dateline_dttm=DEADLINE),
        participant(applicant_id="a3", state="obsolete"),
        participant(applicant_id="a4"),
        participant(dateline_dttm=None),
    ]
    # Lima is five hours behind UTC, so the deadline is 12:00:01 UTC there and 06:00:01 UTC in Madrid.
    edge = [T(2024, 2, 14, 12, 0, s) for s in (0, 1, 2)] + [T(2024, 2, 14, 3), T(2024, 2, 15, 3)]
    first = [journey(i, 1, start) for i, start in enumerate(edge)]
    first += [journey(10 + i, 2, T(2024, 2, 14, 6, 0, i), region=2) for i in range(3)]
    first += [journey(20, 1, T(2024, 1, 22, 9), region=3), journey(21, 1, T(2024, 1, 22, 9), end_state=7), journey(22, 3, T(2024, 1, 22))]
    write_tables(
        spark, base, referral_participants=people, ops_fac_journey=[*first, first[0]],
        ops_fac_journeytotals=[alert(0), alert(0, "duration_too_short"), alert(1, None), alert(30), alert(3, "", "strange_journey")],
        **DIMENSIONS,
    )

    def check(*rules):
        for rule in rules:
            got = rows(streams.streaming_progress(spark, base, rule=rule, state_dir=f"{state}-{rule}"))
            assert got == rows(core.journey_progress(spark, base, rule=rule)) and got

    check("alerts", "pricing")
    # A late journey whose alert came first, a repeat, and an alert on a journey counted before.
    land(spark, base, "ops_fac_journey", [journey(30, 1, T(2024, 1, 23, 9)), first[0], journey(31, 2, T(2024, 1, 2, 9))])
    land(spark, base, "ops_fac_journeytotals", [alert(10), alert(0), alert(31, None, "strange_journey")])
    check("alerts", "pricing")
    check("alerts")


def test_a_zone_that_is_set_later_places_earlier_journeys(spark, tmp_path):
    base, state = str(tmp_path / "in"), str(tmp_path / "state")
    write_tables(spark, base, referral_participants=[participant()], ops_fac_journey=[journey(1, 1, T(2024, 1, 22, 9), region=3)], **DIMENSIONS)
    assert rows(streams.streaming_progress(spark, base, state_dir=state)) == []
    schema = schemas.TABLES["ops_dim_region"]
    zones = spark.createDataFrame([(3, "lab", "America/Lima")], "sk_region long, id_region string, ds_time_zone string")
    tables = Tables(spark, base).override("ops_dim_region", zones.select(*schema.fieldNames()))
    assert rows(streams.streaming_progress(spark, tables, state_dir=state)) == [("a1", DEADLINE, 1, 0, 1)]


def test_ledger_stream_passes_on_legs_of_a_payment_run(spark, tmp_path):
    base, state = str(tmp_path / "in"), str(tmp_path / "state")
    now = T(2024, 2, 14, 12)
    stored = {
        "id": 7, "referral_bonus_id": "g9_a9_referrer", "region_id": "lima", "timezone": "America/Lima", "driver_id": "g9",
        "amount": 10, "currency": "PEN", "currency_factor": 100, "tax_code": "", "category": "referral", "created_at_utc": now - dt.timedelta(9),
    }
    write_tables(spark, base, referral_participants=[participant(state="achieved")], referral_bonus_request=[stored], **DIMENSIONS)
    assert [r.id for r in streams.streaming_ledger_dedup(spark, base, state_dir=state).collect()] == [7]
    jobs.pay_job(spark, base, str(now), state_dir=state)
    for _ in range(2):
        got = {r.referral_bonus_id for r in streams.streaming_ledger_dedup(spark, base, state_dir=state).collect()}
        assert got == {"g9_a9_referrer", "g1_a1_referrer", "g1_a1_referred"}
    assert spark.read.parquet(f"{state}/ledger_dedup/passed/*").count() == 3
