"""Run the three daily jobs over consecutive days on one state folder; plans stay Spark-native."""

import contextlib
import datetime as dt
import io
import os

from padrino.plans import jobs
from padrino.plans.catalog import CATALOG
from padrino.plans.state import ProgrammeState


def test_multi_day_replay_pays_each_bonus_once(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    state = str(tmp_path / "state")
    st = ProgrammeState(spark, base, state)
    rows_before = st.tables.referral_participants.count()
    appended_total = 0
    day = dt.datetime(2025, 9, 24, 6, 30)
    for i in range(4):
        as_of = (day + dt.timedelta(days=i)).strftime("%Y-%m-%d %H:%M:%S")
        appended_total += jobs.enrol_job(spark, base, as_of, state_dir=state).count()
        refreshed = jobs.refresh_job(spark, base, as_of, state_dir=state)
        assert refreshed.count() == rows_before + appended_total
        jobs.pay_job(spark, base, as_of, state_dir=state)
        # a rerun of the same day appends nothing
        assert jobs.pay_job(spark, base, as_of, state_dir=state).count() == 0
        assert jobs.enrol_job(spark, base, as_of, state_dir=state).count() == 0
    ledger = st.ledger.read()
    stored = st.tables.referral_bonus_request
    new = ledger.join(stored.select("id"), "id", "left_anti")
    assert new.count() == new.select("referral_bonus_id").distinct().count()
    assert new.join(stored.select("referral_bonus_id"), "referral_bonus_id", "left_semi").count() == 0
    snapshot, _ = st.current_participants()
    paid_ids = {r.bonus_request_id for r in snapshot.collect() if r.bonus_request_id}
    ledger_ids = {r.referral_bonus_id for r in ledger.collect()}
    assert paid_ids <= ledger_ids | {r.bonus_request_id for r in st.tables.referral_participants.collect()}


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PLANNED = [
    "journey_progress",
    "refresh_participants",
    "enrolment_candidates",
    "attribute_referrals",
    "time_to_goal",
    "driver_daily_dropoffs",
    "referrer_profiles",
    "invitation_code_resolution",
    "cohort_weekly_activity",
    "bonus_requests",
]


def test_plans_have_no_python_udf_or_cartesian_product(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    for name in PLANNED:
        plan = formatted_plan(CATALOG[name](spark, base))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_fact_scans_prune_columns_and_push_filters(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    plan = formatted_plan(CATALOG["enrolment_candidates"](spark, base))
    assert "GreaterThan(dt_start_local_at" in plan and "LessThan(dt_start_local_at" in plan
    assert "tm_loaded_utc_at" not in plan
