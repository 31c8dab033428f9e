"""Bonus legs, append-once ledger, paid stamps, outboxes and profiles (made-up test data)."""

import json

import pytest
from builders import D, T, participant, write_tables

from padrino.operators import bonuses, outbox, profiles
from padrino.plans import jobs
from padrino.sources.schemas import REFERRAL_BONUS_REQUEST, REFERRAL_PARTICIPANTS
from padrino.sources.tables import Tables

AS_OF = "2024-02-14 12:00:00"


def _df(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_both_legs_and_no_legs(spark):
    both = participant(applicant_id="a1", godfather_id="g1", state="achieved")
    none = participant(applicant_id="a2", godfather_id="g1", state="achieved",
                       conditions_amount_granted_godfather=0, conditions_amount_granted_applicant=None)
    p = _df(spark, REFERRAL_PARTICIPANTS, [both, both, none])
    legs = {r.referral_bonus_id: r for r in bonuses.bonus_requests(p, AS_OF).collect()}
    assert set(legs) == {"g1_a1_referrer", "g1_a1_referred"}
    assert legs["g1_a1_referrer"].amount == 1000 and legs["g1_a1_referrer"].driver_id == "g1"
    assert legs["g1_a1_referred"].type == "applicant" and legs["g1_a1_referred"].amount_dated_at == D(2024, 2, 13)
    ledger = _df(spark, REFERRAL_BONUS_REQUEST, [])
    after = bonuses.append_ledger(ledger, bonuses.bonus_requests(p, AS_OF))
    assert sorted(r.id for r in after.collect()) == [1, 2]
    stamped = bonuses.mark_paid(p, after, AS_OF).collect()
    assert sorted(str(r.bonus_request_id) for r in stamped) == ["None", "g1_a1_referred", "g1_a1_referred"]


def test_retry_after_ledger_write_only_stamps(spark):
    p = _df(spark, REFERRAL_PARTICIPANTS, [participant(state="achieved")])
    stored = {
        "id": 7, "referral_bonus_id": "g1_a1_referrer", "region_id": "lima", "timezone": "America/Lima",
        "driver_id": "g1", "amount": 1000, "currency": "PEN", "currency_factor": 100, "tax_code": "",
        "amount_dated_at": D(2024, 2, 13), "notes": "n", "explanation": "e", "category": "referral",
        "created_at_utc": T(2024, 2, 14, 12), "sended_to_couch": None, "couchdb_id": None,
    }
    ledger = _df(spark, REFERRAL_BONUS_REQUEST, [stored])
    requests = bonuses.bonus_requests(p, AS_OF)
    new = bonuses.new_ledger_rows(ledger, requests).collect()
    assert [r.referral_bonus_id for r in new] == ["g1_a1_referred"]
    after = bonuses.append_ledger(ledger, requests)
    assert sorted(r.id for r in after.collect()) == [7, 8]
    # the referrer leg alone does not complete the row
    assert bonuses.mark_paid(p, ledger, AS_OF).collect()[0].bonus_request_id is None
    assert bonuses.mark_paid(p, after, AS_OF).collect()[0].bonus_request_id == "g1_a1_referred"


def test_ids_are_contiguous_across_partitions(spark):
    from padrino.functions.sequence import with_row_index

    df = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5003 as string) as k").repartition(7)
    out = with_row_index(df, ["k"], "pos", start=10, partitions=5).collect()
    by_key = sorted(out, key=lambda r: r.k)
    assert [r.pos for r in by_key] == list(range(10, 5010))


@pytest.fixture()
def pay_tables(spark, tmp_path):
    rows = [
        participant(applicant_id="a1", godfather_id="g1", state="achieved"),
        participant(applicant_id="a2", godfather_id="g1", state="achieved", conditions_amount_granted_applicant=0),
        participant(applicant_id="a3", godfather_id="g2", state="on_time"),
    ]
    return write_tables(spark, str(tmp_path / "tables"), referral_participants=rows)


def test_pay_job_twice_appends_each_leg_once(spark, pay_tables, tmp_path):
    state = str(tmp_path / "state")
    first = jobs.pay_job(spark, pay_tables, AS_OF, state_dir=state)
    assert sorted(r.referral_bonus_id for r in first.collect()) == ["g1_a1_referred", "g1_a1_referrer", "g1_a2_referrer"]
    second = jobs.pay_job(spark, pay_tables, AS_OF, state_dir=state)
    assert second.count() == 0
    from padrino.plans.state import ProgrammeState

    st = ProgrammeState(spark, pay_tables, state)
    ledger = st.ledger.read()
    assert ledger.count() == 3 and ledger.select("referral_bonus_id").distinct().count() == 3
    snapshot, _ = st.current_participants()
    stamps = {r.applicant_id: r.bonus_request_id for r in snapshot.collect()}
    assert stamps == {"a1": "g1_a1_referred", "a2": "g1_a2_referrer", "a3": None}


def test_profiles_blank_cleared_slots_and_escape_json(spark):
    rows = [
        participant(applicant_id="a1", applicant_fullname="Ana", state="clear", created_at_utc=T(2024, 1, 1)),
        participant(applicant_id="a2", applicant_fullname='Bo "the" \\ Best', state="on_time",
                    created_at_utc=T(2024, 1, 2), updated_at_local=T(2024, 1, 3, 13, 5)),
        participant(applicant_id="a3", applicant_fullname=None, state="obsolete"),
    ]
    p = _df(spark, REFERRAL_PARTICIPANTS, rows)
    ref = profiles.referrer_profiles(p).collect()
    assert len(ref) == 1
    r = ref[0]
    assert r.referrals_name_str == ', Bo "the" \\ Best'
    assert r.referrals_dateline_str == ", '14/02/2024'"
    assert r.referrals_updated_at_local_str == ", '03/01/2024 01:05'"
    iso = profiles.referrer_profiles(p, "iso").collect()[0]
    assert iso.referrals_dateline_str == "'', '2024-02-14 07:00:01'"
    lists = [v for k, v in r.asDict().items() if k != "external_id"]
    assert len({v.count(", ") for v in lists}) == 1
    docs = outbox.profile_outbox(profiles.referrer_profiles(p), profiles.applicant_profiles(p)).collect()
    for d in docs:
        parsed = json.loads(d.payload)
        assert parsed["external_id"] == d.recipient


def test_campaign_payloads_parse(spark):
    p = _df(spark, REFERRAL_PARTICIPANTS, [participant(state="achieved")])
    reqs = bonuses.bonus_requests(p, AS_OF)
    out = outbox.campaign_outbox(p, reqs, "c-enrol", "c-ref", "c-app").collect()
    by_key = {r.dedup_key: json.loads(r.payload) for r in out}
    assert by_key["enrolment:a1"] == {"campaign_id": "c-enrol", "recipients": [{"external_user_id": "g1"}]}
    assert by_key["g1_a1_referred"]["campaign_id"] == "c-app"
    assert by_key["g1_a1_referrer"]["recipients"] == [{"external_user_id": "g1"}]


def test_cohort_buckets_are_bounded_and_sorted(spark):
    ids = [f"id{i:04d}" for i in range(25)] + ["Ñu", "zz"]
    df = spark.createDataFrame([(i,) for i in ids], "applicant_id string")
    rows = sorted(outbox.cohort_outbox(df, bucket_size=10).collect(), key=lambda r: r.bucket)
    assert [len(r.ids) for r in rows] == [10, 10, 7]
    flat = [i for r in rows for i in r.ids]
    assert flat == sorted(ids)
    assert json.loads(rows[0].payload)["ids"] == rows[0].ids


def test_tables_reader_binds_by_name(spark, pay_tables):
    t = Tables(spark, pay_tables)
    assert t.referral_participants.count() == 3


def _ledger_row(i, bonus_id, created, amount=1000, **kw):
    row = {
        "id": i, "referral_bonus_id": bonus_id, "region_id": "lima", "timezone": "America/Lima", "driver_id": "g1",
        "amount": amount, "currency": "PEN", "currency_factor": 100, "tax_code": "", "amount_dated_at": D(2024, 2, 13),
        "notes": "n", "explanation": "e", "category": "referral", "created_at_utc": created,
        "sended_to_couch": "yes", "couchdb_id": "x",
    }
    row.update(kw)
    return row


def test_double_payments_and_ledger_checks(spark):
    from padrino.operators import quality, reports

    rows = [
        _ledger_row(1, "g1_a1_referrer", T(2024, 2, 1)),
        _ledger_row(5, "g1_a1_referrer", T(2024, 2, 3), amount=1200),
        _ledger_row(3, "g1_a1_referrer", T(2024, 2, 3), amount=None),
        _ledger_row(2, "g1_a2_referrer", T(2024, 2, 2), category="Referral"),
        _ledger_row(4, "g1_a3_referrer", T(2024, 2, 2), currency=None, sended_to_couch=None),
    ]
    ledger = _df(spark, REFERRAL_BONUS_REQUEST, rows)
    audit = reports.double_payment_audit(ledger).collect()
    assert [(r.referral_bonus_id, r.copies, r.overpaid, r.first_created_at, r.last_created_at) for r in audit] == [
        ("g1_a1_referrer", 3, 1200, T(2024, 2, 1), T(2024, 2, 3))
    ]
    reasons = {r.id: r.reason for r in quality.ledger_validation(ledger).collect()}
    assert reasons == {2: "bad_category", 3: "bad_amount", 4: "null_required", 5: "repeated_bonus_id"}
    assert sorted(r.id for r in reports.ledger_sync_backlog(ledger).collect()) == [4]
    stats = {(r.driver_id, r.month): (r.legs, r.bonus_ids, r.amount_minor) for r in reports.payee_statement(ledger).collect()}
    assert stats[("g1", D(2024, 2, 1))][0] == 4


def test_reconciliation_issues(spark):
    from padrino.operators import quality

    parts = _df(spark, REFERRAL_PARTICIPANTS, [
        participant(applicant_id="a1", state="achieved", bonus_request_id="g1_a1_referred"),
        participant(applicant_id="a2", state="achieved"),
        participant(applicant_id="a3", state="achieved", bonus_request_id="g1_a3_referred"),
    ])
    ledger = _df(spark, REFERRAL_BONUS_REQUEST, [
        _ledger_row(1, "g1_a2_referrer", T(2024, 2, 1)),
        _ledger_row(2, "g1_a3_referred", T(2024, 2, 1)),
    ])
    issues = {r.applicant_id: (r.issue, r.ledger_legs) for r in quality.ledger_reconciliation(parts, ledger).collect()}
    assert issues == {"a1": ("stamp_not_in_ledger", 0), "a2": ("paid_not_stamped", 1), "a3": ("missing_leg", 1)}
