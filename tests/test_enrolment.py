"""Attribution, look-back window, terms and append-once enrolment (made-up test data)."""

import pytest
from builders import AGENCIES, END_STATES, REGIONS, D, T, journey, participant, write_tables

from padrino.operators import enrolment, terms
from padrino.plans import core, jobs
from padrino.sources.tables import Tables

AS_OF = "2024-02-14 12:00:00"


def _config(region, created, goal=3, weeks=2, **kw):
    row = {
        "region_id": region,
        "required_do_num": goal,
        "week_num_limit": weeks,
        "amount_granted_godfather": 1000,
        "amount_granted_applicant": 500,
        "currency": "PEN",
        "currency_factor": 100,
        "tax_code": "",
        "created_at": created,
    }
    row.update(kw)
    return row


@pytest.fixture(scope="module")
def enrol_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("enrol"))
    drivers, users, apps, journeys, first = [], [], [], [], []
    # referrers: g1 a valid driver, g2 a rider (-1), g3 with unknown company
    users += [
        {"id_user": "g1", "ds_email": "G1@x.test ", "ds_name": "Gus", "ds_surname": "One", "fk_company_id": 5},
        {"id_user": "g2", "ds_email": "g2@x.test", "ds_name": "Gia", "ds_surname": "Two", "fk_company_id": -1},
        {"id_user": "g3", "ds_email": "g3@x.test", "ds_name": "Gil", "ds_surname": None, "fk_company_id": None},
    ]
    cases = [
        # applicant, first drop-off (local), code typed
        ("a09", T(2024, 2, 9, 9, 0), " g1@x.test"),
        ("a10", T(2024, 2, 10, 9, 30), "G1@X.TEST"),
        ("a13", T(2024, 2, 13, 23, 0), "g1@x.test"),
        ("a14", T(2024, 2, 14, 1, 0), "g1@x.test"),
        ("aself", T(2024, 2, 11, 9, 0), "ASELF@X.TEST"),
        ("arider", T(2024, 2, 11, 9, 0), "g2@x.test"),
        ("anull", T(2024, 2, 11, 9, 0), "g3@x.test"),
        ("atab", T(2024, 2, 11, 9, 0), "\tg1@x.test"),
        ("aold", T(2024, 2, 12, 9, 0), "g1@x.test"),
    ]
    for i, (aid, local, code) in enumerate(cases):
        sk = 100 + i
        drivers.append({"sk_driver": sk, "id_driver": aid, "ds_name": aid.upper(), "ds_surname": "X", "fk_applicant_id": sk})
        users.append({"id_user": aid, "ds_email": f"{aid}@x.test", "ds_name": aid, "ds_surname": "X", "fk_company_id": 5})
        apps.append({"sk_applicantdetail": sk, "ds_driver_invitation_code": code})
        journeys.append(journey(sk, sk, local, local_date=local.date()))
        first.append({"sk_journey": sk, "fk_driver_id": sk, "tm_start_local_at": local})
    return write_tables(
        spark,
        root,
        ops_dim_region=REGIONS,
        ops_dim_end_state=END_STATES,
        ops_dim_agency=AGENCIES,
        ops_dim_driver=drivers + drivers[:1],
        ops_dim_user=users,
        lgt_fac_applicantdetail=apps,
        ops_fac_journey=journeys,
        ops_fac_journey_min_do_driver=first,
        referral_region_config=[
            _config("lima", T(2024, 1, 1), goal=99),
            _config("lima", T(2024, 2, 1), goal=3, weeks=2, tax_code="A"),
            _config("lima", T(2024, 2, 1), goal=3, weeks=2, tax_code="B"),
            _config("lima", None, goal=1),
            _config("lima", T(2024, 3, 1), goal=50),
            _config("ghost", T(2024, 1, 1)),
        ],
        referral_participants=[participant(applicant_id="aold", state="obsolete")],
    )


def test_current_terms_tie_break_and_as_of(spark, enrol_tables):
    cfg = Tables(spark, enrol_tables).referral_region_config
    lima = [r for r in terms.current_terms(cfg, AS_OF).collect() if r.region_id == "lima"]
    assert len(lima) == 1 and lima[0].tax_code == "B" and lima[0].required_do_num == 3
    assert [r.required_do_num for r in terms.current_terms(cfg).collect() if r.region_id == "lima"] == [50]
    ties = [r for r in terms.current_terms(cfg, AS_OF, keep_ties=True).collect() if r.region_id == "lima"]
    assert sorted(r.tax_code for r in ties) == ["A", "B"]


def test_candidates_window_and_validity(spark, enrol_tables):
    rows = {r.applicant_id: r for r in core.enrolment_candidates(spark, enrol_tables, AS_OF).collect()}
    assert set(rows) == {"a10", "a13", "aold"}
    assert rows["a10"].dateline_dttm == T(2024, 2, 25, 9, 30)
    assert rows["a10"].applicant_code == "g1@x.test" and rows["a10"].godfather_fullname == "Gus One"
    assert rows["a10"].state == "on_time" and rows["a10"].do_num == 0
    assert rows["a10"].created_at_utc == T(2024, 2, 14, 12, 0)


def test_enrol_appends_once_and_blocks_obsolete(spark, enrol_tables):
    t = Tables(spark, enrol_tables)
    cands = core.enrolment_candidates(spark, enrol_tables, AS_OF)
    appended = enrolment.new_participants(t.referral_participants, cands)
    assert sorted(r.applicant_id for r in appended.collect()) == ["a10", "a13"]
    snapshot = enrolment.enrol(t.referral_participants, appended)
    again = enrolment.new_participants(snapshot, cands)
    assert again.count() == 0
    summary = {r.region_id: (r.new_participants, r.skipped) for r in core.enrolment_summary(spark, enrol_tables, AS_OF).collect()}
    assert summary == {"lima": (2, 1), "ghost": (0, 0)}


def test_enrol_job_restart_appends_nothing(spark, enrol_tables, tmp_path):
    state = str(tmp_path / "state")
    first = jobs.enrol_job(spark, enrol_tables, AS_OF, state_dir=state)
    assert first.count() == 2
    second = jobs.enrol_job(spark, enrol_tables, AS_OF, state_dir=state)
    assert second.count() == 0


def test_code_resolution(spark, enrol_tables):
    out = {r.applicant_id: r.outcome for r in core_resolution(spark, enrol_tables)}
    assert out["a10"] == "valid" and out["aself"] == "self" and out["arider"] == "not_driver"
    assert out["anull"] == "not_driver" and out["atab"] == "unknown"


def core_resolution(spark, root):
    from padrino.plans import reports

    return reports.invitation_code_resolution(spark, root).collect()


def test_dates_are_dates(spark, enrol_tables):
    r = core.attribute_referrals(spark, enrol_tables).filter("applicant_id = 'a10'").collect()[0]
    assert r.first_do_local_date == D(2024, 2, 10)
