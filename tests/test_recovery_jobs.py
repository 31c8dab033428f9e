"""Catching up after an outage and repairing payments, with stops between steps (rows made up for the tests)."""

import pytest
from builders import AGENCIES, END_STATES, REGIONS, T, journey, participant, write_tables

from padrino.plans import jobs, reports
from padrino.plans.state import ProgrammeState

DRIVERS = [{"sk_driver": k, "id_driver": f"a{k}", "ds_name": "N", "ds_surname": None, "fk_applicant_id": k} for k in range(1, 4)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """a1 reaches its goal on the second day; a2 was half paid; a3 is first seen on the second day."""
    rows = [
        participant(),
        participant(applicant_id="a2", state="clear", do_num=9, conditions_required_do=3),
        participant(applicant_id="a9", godfather_id="g9", state="expired", bonus_request_id="g9_a9_referred"),
    ]
    ledger = [
        {"id": i, "referral_bonus_id": bonus, "driver_id": "x", "amount": 1000, "created_at_utc": T(2024, 1, i), "currency": "PEN", "category": "referral"}
        for i, bonus in ((3, "g1_a2_referrer"), (4, "g1_a2_referrer"))
    ]
    journeys = [journey(k, 1, T(2024, 1, 21, 9 + k)) for k in range(1, 4)] + [journey(9, 3, T(2024, 1, 22, 20))]
    users = [{"id_user": f"a{k}", "ds_email": f"a{k}@x.test", "ds_name": "N", "ds_surname": None, "fk_company_id": 1} for k in range(1, 4)]
    users.append({"id_user": "g1", "ds_email": "g1@x.test", "ds_name": "Gus", "ds_surname": None, "fk_company_id": 1})
    terms = {"region_id": "lima", "required_do_num": 3, "week_num_limit": 2, "amount_granted_godfather": 1000, "amount_granted_applicant": 500,
             "currency": "PEN", "currency_factor": 100, "tax_code": "", "created_at": T(2024, 1, 1)}
    return write_tables(
        spark, str(tmp_path_factory.mktemp("recovery") / "tables"), referral_participants=rows, referral_bonus_request=ledger, ops_fac_journey=journeys,
        ops_dim_region=REGIONS, ops_dim_end_state=END_STATES, ops_dim_agency=AGENCIES, ops_dim_driver=DRIVERS, ops_dim_user=users, referral_region_config=[terms],
        lgt_fac_applicantdetail=[{"sk_applicantdetail": 3, "ds_driver_invitation_code": "G1@x.test "}],
        ops_fac_journey_min_do_driver=[{"sk_journey": 9, "fk_driver_id": 3, "tm_start_local_at": T(2024, 1, 22, 15)}],
    )


def test_catching_up_in_one_go_in_two_calls_and_after_stops(spark, base, tmp_path, monkeypatch):
    first = "2024-01-22 06:30:00"
    want = [tuple(r) for r in jobs.catch_up_job(spark, base, first, 2, str(tmp_path / "once")).orderBy("as_of").collect()]
    # as_of, enrolled, on_time, achieved, expired, clear, obsolete, paid, legs
    assert want == [(T(2024, 1, 22, 6, 30), 0, 0, 1, 1, 1, 0, 2, 2), (T(2024, 1, 23, 6, 30), 1, 1, 1, 1, 1, 0, 2, 0)]

    jobs.catch_up_job(spark, base, first, 1, str(tmp_path / "twice"))
    again = jobs.catch_up_job(spark, base, first, 2, str(tmp_path / "twice")).orderBy("as_of")
    assert [tuple(r) for r in again.collect()] == want

    class Stop(Exception):
        pass

    done = []

    def stopping(name):
        job = getattr(jobs, name)

        def run(*args, **kw):
            job(*args, **kw)
            if (name, args[2]) not in done:
                done.append((name, args[2]))
                raise Stop  # after the job's writes, before they are noted

        return run

    for name in ("enrol_job", "refresh_job", "pay_job"):
        monkeypatch.setattr(jobs, name, stopping(name))
    for _ in range(7):
        try:
            rows = jobs.catch_up_job(spark, base, first, 2, str(tmp_path / "stops"))
        except Stop:
            continue
    assert [tuple(r) for r in rows.orderBy("as_of").collect()] == want and len(done) == 6
    bonus = [r.referral_bonus_id for r in ProgrammeState(spark, base, str(tmp_path / "stops")).ledger.read().collect()]
    assert sorted(bonus) == ["g1_a1_referred", "g1_a1_referrer", "g1_a2_referrer", "g1_a2_referrer"]


def test_repair_pays_lost_legs_once(spark, base, tmp_path):
    state = str(tmp_path / "state")
    found = jobs.repair_payments_job(spark, base, "2024-02-01 06:30:00", state).collect()
    assert {(r.referral_bonus_id, r.driver_id, r.amount) for r in found} == {("g1_a2_referred", "a2", 500), ("g9_a9_referrer", "g9", 1000), ("g9_a9_referred", "a9", 500)}
    st = ProgrammeState(spark, base, state)
    stamps = {r.applicant_id: r.bonus_request_id for r in st.current_participants()[0].collect()}
    assert stamps == {"a1": None, "a2": "g1_a2_referred", "a9": "g9_a9_referred"}
    assert [(r.referral_bonus_id, r.overpaid) for r in st.output("overpaid").collect()] == [("g1_a2_referrer", 1000)]
    assert {r.recipient for r in st.outbox.read().collect()} == {"a2", "g9", "a9"}
    assert jobs.repair_payments_job(spark, base, "2024-02-02 06:30:00", state).count() == 0
    assert st.ledger.read().count() == 5


def test_liability_and_unenrolled(spark, base):
    owed = {(r.status, r.legs, r.amount_minor) for r in reports.bonus_liability(spark, base).collect()}
    assert owed == {("possible", 2, 1500), ("forfeited", 1, 500), ("lost", 2, 1500)}
    for as_of, reason in (("2024-01-22 06:30:00", "later"), ("2024-01-23 06:30:00", "due"), ("2024-02-23 06:30:00", "missed")):
        assert [tuple(r) for r in reports.unenrolled_referrals(spark, base, as_of).select("applicant_id", "reason").collect()] == [("a3", reason)]


def test_other_terms_and_uplift(spark, base):
    grid = {(r.weeks, r.goal): (r.applicants, r.reaching) for r in reports.terms_what_if(spark, base, "2024-01-29 06:30:00", (1, 2), (3, 4)).collect()}
    assert grid == {(1, 3): (3, 1), (1, 4): (3, 0)}
    rows = {(r.source, r.drivers, r.dropoffs_28d, r.retained) for r in reports.referral_uplift(spark, base).collect()}
    assert rows == {("referred", 1, 3, 0), ("organic", 1, 1, 0)}


def test_copies_and_missing_starts(spark, base, tmp_path):
    """A journey whose copies differ counts once, from its earliest start; one without a start comes last."""
    from padrino.sources.tables import Tables

    t = Tables(spark, base)
    rows = [journey(1, 1, T(2024, 1, 21, 9)), journey(1, 1, T(2024, 1, 22, 9)), journey(2, 1, T(2024, 1, 25, 9))]
    missing = {**journey(3, 1, T(2024, 1, 1)), "tm_start_utc_at": None}
    names = t.ops_fac_journey.columns
    t.override("ops_fac_journey", spark.createDataFrame([tuple(r[c] for c in names) for r in [*rows, missing]], t.ops_fac_journey.schema))
    t.override("referral_participants", t.referral_participants.filter("applicant_id = 'a1'").selectExpr(
        *[f"{c}" if c != "conditions_required_do" else "2 AS conditions_required_do" for c in t.referral_participants.columns]))
    assert [r.goal_reached_local for r in reports.time_to_goal(spark, t).collect()] == [T(2024, 1, 25, 4)]
    assert [r.sk_journey for r in reports.first_dropoff_per_driver(spark, t).collect()] == [1]
