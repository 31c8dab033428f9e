"""State ladder, drop-off counting and staging on hand-built rows (made-up test data)."""

import datetime as dt

import pytest
from builders import AGENCIES, END_STATES, REGIONS, T, journey, participant, write_tables

from padrino.operators import progress
from padrino.sources.schemas import REFERRAL_PARTICIPANTS
from padrino.sources.tables import Tables

AS_OF = "2024-02-14 12:00:00"  # 07:00:00 in America/Lima


def _participants(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in REFERRAL_PARTICIPANTS.fieldNames()) for r in rows], REFERRAL_PARTICIPANTS)


@pytest.mark.parametrize(
    "deadline, net, expected",
    [
        (T(2024, 2, 14, 7, 0, 1), 2, "on_time"),
        (T(2024, 2, 14, 7, 0, 0), 2, "expired"),
        (T(2024, 2, 7, 7, 0, 0), 3, "achieved"),
        (T(2024, 2, 7, 6, 59, 59), 3, "clear"),
        (T(2024, 2, 5, 7, 0, 0), 0, "clear"),
        (T(2024, 2, 5, 6, 59, 59), 0, "obsolete"),
    ],
)
def test_ladder_boundaries(spark, deadline, net, expected):
    p = _participants(spark, [participant(dateline_dttm=deadline)])
    prog = spark.createDataFrame([("a1", deadline, net + 1, 1, net)],
                                 "applicant_id string, dateline_dttm timestamp_ntz, do_gross bigint, do_strange bigint, do_net bigint")
    out = progress.refresh_participants(p, prog, AS_OF).collect()[0]
    assert out.state == expected
    assert out.do_num == net and out.do_strange_num == 1
    assert out.updated_at_local == T(2024, 2, 14, 7, 0)
    assert out.updated_at_utc == T(2024, 2, 14, 12, 0)


def test_rows_without_progress_are_unchanged_unless_aged(spark):
    row = participant(dateline_dttm=T(2024, 2, 1, 7, 0), do_num=5, state="on_time")
    p = _participants(spark, [row, row])
    prog = spark.createDataFrame([], "applicant_id string, dateline_dttm timestamp_ntz, do_gross bigint, do_strange bigint, do_net bigint")
    same = progress.refresh_participants(p, prog, AS_OF).collect()
    assert len(same) == 2 and all(r.asDict() == row for r in same)
    aged = progress.refresh_participants(p, prog, AS_OF, age_idle=True).collect()
    assert [r.state for r in aged] == ["obsolete", "obsolete"] and aged[0].do_num == 5


@pytest.fixture(scope="module")
def counting_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("counting"))
    deadline = T(2024, 2, 13, 22, 0)
    return write_tables(
        spark,
        root,
        ops_dim_region=REGIONS,
        ops_dim_end_state=END_STATES,
        ops_dim_agency=AGENCIES,
        ops_dim_driver=[
            {"sk_driver": 10, "id_driver": "a1", "ds_name": "Ana", "ds_surname": "One", "fk_applicant_id": 1},
            {"sk_driver": 11, "id_driver": "a2", "ds_name": "Bo", "ds_surname": "Two", "fk_applicant_id": 2},
            {"sk_driver": 12, "id_driver": "a3", "ds_name": "Cy", "ds_surname": "Three", "fk_applicant_id": 3},
        ],
        ops_fac_journey=[
            # a1: four drop-offs, two strange, one with NULL alerts; one cancelled; one at the deadline
            journey(1, 10, T(2024, 2, 1, 12)),
            journey(2, 10, T(2024, 2, 2, 12)),
            journey(3, 10, T(2024, 2, 3, 12)),
            journey(4, 10, T(2024, 2, 4, 12)),
            journey(4, 10, T(2024, 2, 4, 12)),
            journey(5, 10, T(2024, 2, 5, 12), end_state=7),
            journey(6, 10, T(2024, 2, 14, 3, 0)),
            # evening journey: 01:00 UTC is 20:00 of the previous day in Lima
            journey(7, 10, T(2024, 2, 14, 1, 0)),
            # a2: two journeys in Lima and two in Madrid
            journey(20, 11, T(2024, 2, 1, 12)),
            journey(21, 11, T(2024, 2, 2, 12)),
            journey(22, 11, T(2024, 2, 3, 12), region=2),
            journey(23, 11, T(2024, 2, 4, 12), region=2),
            # a3: only a journey in a region without a zone
            journey(30, 12, T(2024, 2, 1, 12), region=3),
        ],
        ops_fac_journeytotals=[
            {"fk_journey_id": 1, "ds_pricing_source": "strange_journey", "ds_alerts": "distance-too-short"},
            {"fk_journey_id": 2, "ds_pricing_source": "dynamic", "ds_alerts": "duration_too_short,pickup_far"},
            {"fk_journey_id": 2, "ds_pricing_source": "dynamic", "ds_alerts": "duration_too_short,pickup_far"},
            {"fk_journey_id": 3, "ds_pricing_source": None, "ds_alerts": None},
            {"fk_journey_id": 4, "ds_pricing_source": "fixed", "ds_alerts": ""},
            {"fk_journey_id": 7, "ds_pricing_source": "fixed", "ds_alerts": "Distance_Too_Short"},
        ],
        referral_participants=[
            participant(applicant_id="a1", dateline_dttm=deadline),
            participant(applicant_id="a2", dateline_dttm=T(2024, 3, 1)),
            participant(applicant_id="a3", dateline_dttm=T(2024, 3, 1)),
        ],
    )


def test_counting_rules(spark, counting_tables):
    t = Tables(spark, counting_tables)
    rows = {r.applicant_id: r for r in progress.journey_progress(t, rule="alerts").collect()}
    # a1: journeys 1-4 and the evening journey 7 count; 6 starts after the deadline locally
    assert (rows["a1"].do_gross, rows["a1"].do_strange, rows["a1"].do_net) == (5, 2, 3)
    assert (rows["a2"].do_gross, rows["a2"].do_net) == (4, 4)
    assert "a3" not in rows
    pricing = {r.applicant_id: r for r in progress.journey_progress(t, rule="pricing").collect()}
    assert pricing["a1"].do_strange == 1


def test_staging_keeps_evening_journeys(spark, counting_tables):
    t = Tables(spark, counting_tables)
    staged = {r.journey_id for r in progress.stage_journeys(t).collect()}
    assert {"j1", "j2", "j3", "j4", "j7"} <= staged
    assert "j5" not in staged


def test_refresh_preserves_rows_and_is_repeatable(spark, counting_tables):
    t = Tables(spark, counting_tables)
    p = t.referral_participants
    once = progress.refresh_participants(p, progress.journey_progress(t, p), AS_OF)
    twice = progress.refresh_participants(once, progress.journey_progress(t, once), AS_OF)
    assert once.count() == p.count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_unknown_zone_is_never_converted(spark):
    p = _participants(spark, [participant(timezone="Mars/Olympus", dateline_dttm=T(2024, 1, 1))])
    prog = spark.createDataFrame([("a1", T(2024, 1, 1), 3, 0, 3)],
                                 "applicant_id string, dateline_dttm timestamp_ntz, do_gross bigint, do_strange bigint, do_net bigint")
    out = progress.refresh_participants(p, prog, AS_OF).collect()[0]
    assert out.state == "on_time" and out.do_num == 0


def test_session_time_zone_does_not_change_results(spark, counting_tables):
    t = Tables(spark, counting_tables)
    before = sorted(map(tuple, progress.journey_progress(t).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = sorted(map(tuple, progress.journey_progress(Tables(spark, counting_tables)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_local_time_follows_offset_changes(spark):
    from pyspark.sql import functions as F

    from padrino.functions.time import to_local

    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 31, 0, 30),), (dt.datetime(2024, 3, 31, 1, 30),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(to_local(F.col("ts"), F.lit("Europe/Madrid"))).collect()]
    assert got == [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 3, 31, 3, 30)]


def test_ladder_matches_a_plain_python_ladder_on_random_rows(spark):
    import random
    import zoneinfo

    rng = random.Random(11)
    zones = ["America/Lima", "Europe/Madrid", "America/Santiago", "Asia/Kolkata", None, "Not/AZone"]
    now_utc = dt.datetime(2024, 2, 14, 12, 0)
    rows, prog = [], []
    for i in range(300):
        zone = rng.choice(zones)
        deadline = now_utc + dt.timedelta(seconds=rng.randint(-12 * 86400, 3 * 86400))
        if i % 10 == 0:
            deadline = deadline.replace(microsecond=0)
        net = rng.randint(0, 5)
        state = rng.choice(["on_time", "achieved", "expired", "clear", "obsolete", None])
        rows.append(participant(applicant_id=f"a{i}", timezone=zone, dateline_dttm=deadline, state=state,
                                conditions_required_do=3, do_num=9))
        if i % 4:
            prog.append((f"a{i}", deadline, net + 1, 1, net))

    def expected(r, p):
        if r["state"] in (None, "obsolete") or r["timezone"] not in zoneinfo.available_timezones() or p is None:
            return r["state"], r["do_num"]
        local = now_utc.replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo(r["timezone"])).replace(tzinfo=None)
        d, net = r["dateline_dttm"], p[4]
        if d < local - dt.timedelta(days=9):
            return "obsolete", net
        if d < local - dt.timedelta(days=7):
            return "clear", net
        if net >= 3:
            return "achieved", net
        if d > local:
            return "on_time", net
        return "expired", net

    by_id = {p[0]: p for p in prog}
    p_df = _participants(spark, rows)
    prog_df = spark.createDataFrame(prog, "applicant_id string, dateline_dttm timestamp_ntz, do_gross bigint, do_strange bigint, do_net bigint")
    got = {r.applicant_id: (r.state, r.do_num) for r in progress.refresh_participants(p_df, prog_df, AS_OF).collect()}
    assert got == {r["applicant_id"]: expected(r, by_id.get(r["applicant_id"])) for r in rows}
