"""What goes to other systems, and what is checked or rebuilt, also after a stop (rows made up for the tests)."""

import pytest
from builders import AGENCIES, END_STATES, REGIONS, T, journey, participant, write_tables

from padrino.plans import handover, reports
from padrino.plans.state import ProgrammeState
from padrino.sources.snapshots import AppendStore

AS_OF = "2024-01-24 06:30:00"


def leg(i: int, bonus: str, amount: int | None = 1000, **kw) -> dict:
    return {"id": i, "referral_bonus_id": bonus, "driver_id": "g1", "amount": amount, "currency": "PEN", "category": "referral",
            "created_at_utc": T(2024, 1, i), **kw}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """a1 meets its goal; a2 only ages out; a3 has not been enrolled yet; a4 was paid without drop-offs."""
    rows = [
        participant(),
        participant(applicant_id="a2", godfather_id="g2", dateline_dttm=T(2024, 1, 12)),
        participant(applicant_id="a4", godfather_id="g4", state="obsolete", bonus_request_id="g4_a4_referred"),
    ]
    ledger = [
        leg(1, "g4_a4_referred", 500, driver_id="a4", sended_to_couch="yes", couchdb_id="c1"),
        leg(2, "g4_a4_referrer", driver_id="g4", sended_to_couch="yes"),
        leg(3, "g5_a5_referrer"), leg(4, "g5_a5_referrer"),
        leg(5, "g6_a6_referrer", None), leg(6, "g6_a6_referrer"),
    ]
    drivers = [{"sk_driver": k, "id_driver": f"a{k}", "ds_name": "N", "ds_surname": "S", "fk_applicant_id": k} for k in range(1, 4)]
    users = [{"id_user": i, "ds_email": f"{i}@x.test", "ds_name": "N", "ds_surname": "S", "fk_company_id": 1} for i in ("a1", "a2", "a3", "g1", "g2")]
    terms = {"region_id": "lima", "required_do_num": 1, "week_num_limit": 2, "amount_granted_godfather": 1000, "amount_granted_applicant": 500,
             "currency": "PEN", "currency_factor": 100, "tax_code": "", "created_at": T(2024, 1, 23)}
    journeys = [journey(k, 1, T(2024, 1, 20, 9 + k)) for k in range(1, 4)] + [journey(8, 2, T(2024, 1, 11, 9)), journey(9, 3, T(2024, 1, 22, 20))]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("handover") / "tables"), referral_participants=rows, referral_bonus_request=ledger, ops_fac_journey=journeys,
        ops_dim_region=REGIONS, ops_dim_end_state=END_STATES, ops_dim_agency=AGENCIES, ops_dim_driver=drivers, ops_dim_user=users, referral_region_config=[terms],
        lgt_fac_applicantdetail=[{"sk_applicantdetail": k, "ds_driver_invitation_code": f"g{g}@x.test"} for k, g in ((1, 1), (2, 2), (3, 1))],
        ops_fac_journey_min_do_driver=[{"sk_journey": 9, "fk_driver_id": 3, "tm_start_local_at": T(2024, 1, 22, 15)}],
    )


class Stop(Exception):
    pass


def stop_at(monkeypatch, cls, name: str, call: int) -> None:
    """Make the ``call``-th use of a method fail before it does anything."""
    real, used = getattr(cls, name), []

    def run(self, *args, **kw):
        used.append(1)
        if len(used) == call:
            raise Stop
        return real(self, *args, **kw)

    monkeypatch.setattr(cls, name, run)


def test_changed_profiles_are_sent_once(spark, base, tmp_path):
    state = str(tmp_path / "state")
    rows = {(r.audience, r.recipient): r for r in handover.profile_sync_job(spark, base, AS_OF, state).collect()}
    assert {k: r.change for k, r in rows.items()} == {
        ("referrer", "g1"): "changed", ("applicant", "a1"): "changed", ("applicant", "a3"): "new", ("referrer", "g2"): "removed", ("applicant", "a2"): "removed",
    }
    assert rows["referrer", "g1"].state == "achieved, achieved" and rows["referrer", "g1"].actual_do == "3, 1"
    assert set(rows["referrer", "g2"][3:]) == {""}
    sent = spark.read.parquet(f"{state}/outbox/profiles/*")
    assert {(r.audience, r.recipient) for r in sent.collect()} == set(rows) and sent.count() == len(rows)
    assert '"referrals_gf_state_str":"achieved"' in sent.filter("recipient = 'a1'").first().payload
    assert handover.profile_sync_job(spark, base, AS_OF, state).count() == 0


def test_a_stop_loses_no_profile(spark, base, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    with monkeypatch.context() as m:
        stop_at(m, AppendStore, "append", 2)  # participants are refreshed, documents not yet written
        with pytest.raises(Stop):
            handover.profile_sync_job(spark, base, AS_OF, state)
    assert ProgrammeState(spark, base, state).participants.latest() == 2
    assert handover.profile_sync_job(spark, base, "2024-01-24 07:30:00", state).count() == 5


def test_ledger_rows_are_handed_over_once(spark, base, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    with monkeypatch.context() as m:
        stop_at(m, AppendStore, "append", 2)  # documents are written, marks not yet
        with pytest.raises(Stop):
            handover.ledger_sync_job(spark, base, state)
    st = ProgrammeState(spark, base, state)
    assert [r.id for r in handover.ledger_sync_job(spark, base, state).collect()] == [3]
    assert handover.ledger_sync_job(spark, base, state).count() == 0
    assert [r.id for r in spark.read.parquet(f"{state}/outbox/payments/*").collect()] == [3]
    assert {r.id for r in st.output("held_payments").collect()} == {2, 4, 5, 6}
    before, after = ({r.id: r for r in df.collect()} for df in (st.tables.referral_bonus_request, st.ledger.read()))
    assert after.keys() == before.keys() and [i for i in before if before[i] != after[i]] == [3]
    assert after[3].sended_to_couch and after[3].couchdb_id and after[3][:14] == before[3][:14]


def test_recheck_finds_overpaid_and_unpaid_bonuses(spark, base, tmp_path):
    state = str(tmp_path / "state")
    rows = {(r.referral_bonus_id, r.due, r.paid, r.action) for r in handover.bonus_recheck_job(spark, base, state_dir=state).collect()}
    assert rows == {
        ("g4_a4_referred", 0, 500, "recover"), ("g4_a4_referrer", 0, 1000, "recover"),
        ("g5_a5_referrer", 0, 2000, "recover"), ("g6_a6_referrer", 0, 1000, "recover"),
    }
    st = ProgrammeState(spark, base, state)
    assert st.output("recoveries").count() == 4 and st.output("arrears").count() == 0


def test_rebuilding_follows_the_terms_in_force(spark, base, tmp_path):
    """Terms exist since the 23rd: a1 (first seen on the 20th) and a3 are enrolled by that day's run, a2 came too early."""
    rows = {r.applicant_id: r for r in handover.rebuild_participants_job(spark, base, AS_OF, str(tmp_path / "state")).collect()}
    assert {k: (r.godfather_id, r.state, r.do_num, r.created_at_utc) for k, r in rows.items()} == {
        "a1": ("g1", "achieved", 3, T(2024, 1, 23, 6, 30)), "a3": ("g1", "achieved", 1, T(2024, 1, 23, 6, 30)),
    }
    assert all(r.bonus_request_id is None for r in rows.values())


def test_acquisition_cost(spark, base):
    rows = {(r.applicants, r.dropoffs, r.cost_minor, r.cost_per_dropoff) for r in reports.acquisition_cost(spark, base).collect()}
    assert rows == {(3, 4, 1500, 375.0)}
