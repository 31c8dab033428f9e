"""Graph walk, sketches, models and streaming checked against brute force or their laws."""

import collections
import os

import pytest
from builders import T, participant
from pyspark.sql import functions as F

from padrino.operators import graph
from padrino.plans import graph as graph_plans
from padrino.plans import models, sketches, streams
from padrino.plans.catalog import CATALOG
from padrino.sources.schemas import REFERRAL_PARTICIPANTS


def _bfs(edges):
    out = collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    result = {}
    for root in list(out):
        dist, frontier = {}, [root]
        d = 0
        while frontier:
            d += 1
            nxt = []
            for n in frontier:
                for m in out.get(n, ()):
                    if m != root and m not in dist:
                        dist[m] = d
                        nxt.append(m)
            frontier = nxt
        result[root] = (len(out[root]), len(dist), max(dist.values()))
    return result


def test_tree_metrics_match_brute_force_with_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("x", "y"), ("y", "x"), ("a", "a"), ("b", "c")]
    rows = [participant(godfather_id=g, applicant_id=a) for g, a in edges] + [participant(godfather_id=None, applicant_id="q")]
    p = spark.createDataFrame([tuple(r[f] for f in REFERRAL_PARTICIPANTS.fieldNames()) for r in rows], REFERRAL_PARTICIPANTS)
    got = {r.godfather_id: (r.direct, r.descendants, r.depth) for r in graph.referral_tree_metrics(p).collect()}
    assert got == _bfs({(g, a) for g, a in edges if g != a})


def test_tree_metrics_on_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = graph_plans.referral_tree_metrics(spark, base).collect()
    from padrino.sources.tables import Tables

    edges = {(r.godfather_id, r.applicant_id) for r in Tables(spark, base).referral_participants.collect()
             if r.godfather_id and r.applicant_id and r.godfather_id != r.applicant_id}
    assert {r.godfather_id: (r.direct, r.descendants, r.depth) for r in rows} == _bfs(edges)


def test_distinct_driver_estimates_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    est = {(r.region_id, r.local_date): r.drivers_estimate for r in sketches.approx_distinct_drivers_by_region_day(spark, base).collect()}
    from padrino.operators import progress
    from padrino.sources.tables import Tables

    t = Tables(spark, base)
    exact = (
        progress.completed_journeys(t, ["fk_driver_id", "fk_region_id", "dt_start_local_at"])
        .filter(F.col("dt_start_local_at").isNotNull())
        .join(progress.region_zones(t), "fk_region_id")
        .groupBy("region_id", "dt_start_local_at")
        .agg(F.count_distinct("fk_driver_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r.region_id, r.dt_start_local_at)]
        assert e == r.n if r.n <= 100 else abs(e - r.n) <= 0.05 * r.n


def test_quantile_ranks_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    from padrino.operators import progress
    from padrino.sources.tables import Tables

    t = Tables(spark, base)
    per = (
        progress.completed_journeys(t, ["sk_journey", "fk_driver_id", "fk_region_id"])
        .join(progress.region_zones(t), "fk_region_id")
        .groupBy("region_id", "fk_driver_id")
        .agg(F.count_distinct("sk_journey").alias("x"))
        .collect()
    )
    values = collections.defaultdict(list)
    for r in per:
        values[r.region_id].append(r.x)
    import math

    for r in sketches.approx_dropoff_quantiles(spark, base).collect():
        xs = sorted(values[r.region_id])
        n = len(xs)
        assert r.drivers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_referrers_exact_shares(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.code: r.est_applications for r in sketches.approx_heavy_referrers(spark, base).collect()}
    from padrino.sources.tables import Tables

    apps = {}
    for r in Tables(spark, base).lgt_fac_applicantdetail.collect():
        c = r.ds_driver_invitation_code
        if c is not None and c.strip(" ").lower() != "":
            apps[r.sk_applicantdetail] = c.strip(" ").lower()
    counts = collections.Counter(apps.values())
    n = len(apps)
    for code, c in counts.items():
        if c >= 0.005 * n:
            assert got[code] == c
    assert all(counts[c] >= 0.004 * n for c in got)


def test_propensity_ranks_held_out_outcomes(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from padrino.operators import models as m
    from padrino.sources.tables import Tables

    p = Tables(spark, os.path.join(data_root, "sf0.1")).referral_participants
    feats = m.enrolment_features(p).filter(F.col("label").isNotNull() & (F.col("state") != "on_time"))
    train, held = feats.randomSplit([0.8, 0.2], seed=7)
    scored = m.score(m.fit_propensity(train), held)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_achieve", labelCol="label").evaluate(scored)
    assert auc >= 0.6, auc
    out = models.achievement_propensity(spark, os.path.join(data_root, "sf0.01")).collect()
    assert all(0.0 <= r.p_achieve <= 1.0 for r in out)


def test_forecast_beats_naive_weekday(spark, data_root):
    from padrino.operators import models as m
    from padrino.sources.tables import Tables

    hist = m.daily_dropoffs(Tables(spark, os.path.join(data_root, "sf0.1")))
    last = hist.agg(F.max("local_date")).first()[0]
    cut = F.date_sub(F.lit(last), 14)
    train = hist.filter(F.col("local_date") <= cut)
    test = hist.filter(F.col("local_date") > cut)
    fc = m.seasonal_forecast(train, horizon=14)
    naive = test.select("region_id", "local_date").join(
        hist.select("region_id", F.date_add("local_date", 7).alias("local_date"), F.col("y").alias("naive")),
        ["region_id", "local_date"], "left",
    ).join(
        hist.select("region_id", F.date_add("local_date", 14).alias("local_date"), F.col("y").alias("naive2")),
        ["region_id", "local_date"], "left",
    ).withColumn("naive", F.when(F.col("local_date") > F.date_add(cut, 7), F.col("naive2")).otherwise(F.col("naive")))
    j = test.join(fc, ["region_id", "local_date"]).join(naive, ["region_id", "local_date"])
    errs = j.agg(
        F.sum(F.abs(F.col("y") - F.col("forecast"))).alias("model"),
        F.sum(F.abs(F.col("y") - F.coalesce(F.col("naive"), F.lit(0.0)))).alias("naive"),
    ).first()
    assert errs.model <= 1.2 * errs.naive, errs
    out = models.dropoff_forecast(spark, os.path.join(data_root, "sf0.01")).collect()
    assert all(r.forecast >= 0 for r in out) and len({r.local_date for r in out}) == 7


def test_streaming_restart_neither_loses_nor_repeats(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(src):
        if not name.startswith("ops_fac_journey."):
            os.symlink(os.path.join(src, name), root / name)
    journeys = spark.read.parquet(os.path.join(src, "ops_fac_journey.parquet"))
    landing = root / "ops_fac_journey.parquet"
    early = journeys.filter(F.col("tm_loaded_utc_at") < T(2025, 8, 1))
    late = journeys.filter(F.col("tm_loaded_utc_at") >= T(2025, 8, 1))
    early.write.parquet(str(landing / "load=1"))
    state = str(tmp_path / "state")
    streams.streaming_progress(spark, str(root), state_dir=state)
    late.write.parquet(str(landing / "load=2"))
    resumed = streams.streaming_progress(spark, str(root), state_dir=state)
    once = CATALOG["journey_progress"](spark, src)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, once.collect()))


def test_segments_and_fraud_scores_cover_every_referrer(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    seg = models.referrer_segments(spark, base).collect()
    fraud = models.referral_fraud_score(spark, base).collect()
    refs = {r.godfather_id for r in spark.read.parquet(os.path.join(base, "referral_participants.parquet")).collect()
            if r.godfather_id}
    assert {r.godfather_id for r in seg} == refs == {r.godfather_id for r in fraud}
    assert all(0.0 <= r.score <= 1.0 for r in fraud)


@pytest.mark.parametrize("name", ["streaming_ledger_dedup", "streaming_late_arrivals"])
def test_streams_run(spark, data_root, name):
    assert CATALOG[name](spark, os.path.join(data_root, "sf0.001")).count() > 0


def test_progress_laws_and_partitioning_independence(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = CATALOG["journey_progress"](spark, base).collect()
    assert all(r.do_net + r.do_strange == r.do_gross and r.do_strange >= 0 for r in rows)
    before = sorted(map(tuple, rows))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, CATALOG["journey_progress"](spark, base).collect()))
        profiles = sorted(map(tuple, CATALOG["referrer_profiles"](spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
    assert profiles == sorted(map(tuple, CATALOG["referrer_profiles"](spark, base).collect()))


def test_append_sink_ignores_a_replayed_batch(spark, tmp_path):
    from padrino.streaming.sinks import AppendSink

    df = spark.createDataFrame([("a", 1)], "k string, v int")
    sink = AppendSink(spark, str(tmp_path / "out"), df.schema)
    sink(df, 0)
    sink(df, 0)
    sink(df, 1)
    assert sink.read().count() == 2


def test_ledger_stream_passes_each_bonus_id_once_across_loads(spark, data_root, tmp_path):
    from padrino.streaming.sinks import AppendSink

    src = os.path.join(data_root, "sf0.001")
    root = tmp_path / "tables"
    root.mkdir()
    ledger = spark.read.parquet(os.path.join(src, "referral_bonus_request.parquet"))
    landing = root / "referral_bonus_request.parquet"
    ledger.write.parquet(str(landing / "load=1"))
    state = str(tmp_path / "state")
    streams.streaming_ledger_dedup(spark, str(root), state_dir=state)
    ledger.limit(5).write.parquet(str(landing / "load=2"))
    result = streams.streaming_ledger_dedup(spark, str(root), state_dir=state)
    passed = AppendSink(spark, os.path.join(state, "ledger_dedup", "passed"), result.schema).read()
    n = ledger.select("referral_bonus_id").distinct().count()
    assert result.count() == n and passed.count() == n
