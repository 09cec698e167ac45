"""Episodes, silent points, gaps in rule cover and per-batch alerts, on readings made up for the tests."""

import random
from collections import defaultdict
from datetime import datetime, timezone

import helpers as H
from pyspark.sql import functions as F

from plantwatch.operators import coverage as C, episodes as E, readings as R, rules as RU, stats as S, thresholds as TH
from plantwatch.plans import streams as PS
from plantwatch.schemas import THRESHOLD_COLUMNS

DAY = 86_400


def good(spark, rows):
    return R.with_metrics(R.parse_readings(H.messages(spark, rows))).where(F.col("reason").isNull())


def at(seconds):
    return datetime.fromtimestamp(H.T0.timestamp() + seconds, tz=timezone.utc).replace(tzinfo=None)


def utc(df, *columns):
    """Times as text, so that the machine's time zone does not matter."""
    return df.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in columns})


def test_episodes_match_a_plain_scan(spark):
    rng = random.Random(5)
    rows = [(H.payload(point=rng.choice("ab"), temp=str(rng.randint(0, 9)), gpk=str(rng.randint(0, 9))), i, rng.randrange(40) * DAY // 10)
            for i in range(150)]
    rules = H.rules(spark, [{"idAlert": 1, "idPom": "a", "TempAlertMax": 6.0, "GpkAlertMin": 2.0},
                            {"idAlert": 2, "idPom": "a", "TempAlertMax": 4.0}, {"idAlert": 3, "idPom": "b", "TempAlertMax": 7.0}])
    flagged = TH.flag_pairs(TH.match_rules(good(spark, rows), RU.normalize_rules(rules)))
    moments = defaultdict(list)
    for r in utc(flagged, "timestamp").collect():
        moments[r.point_id, r.timestamp].append(r)
    expected = set()
    for point in "ab":
        for limit in THRESHOLD_COLUMNS:
            run = []
            for time in [*sorted(t for p, t in moments if p == point), None]:
                hits = {r.offset: r[limit.split("_")[0]] for r in moments.get((point, time), []) if r[f"{limit}_flag"]}
                if hits:
                    run.append((time, hits))
                elif run:
                    values = [v for _, h in run for v in h.values()]
                    expected.add((point, limit, run[0][0], run[-1][0], (max if limit.endswith("max") else min)(values), len(values)))
                    run = []
    found = utc(E.alert_episodes(flagged), "started", "ended").select("point_id", "limit_name", "started", "ended", "peak", "readings").collect()
    assert len(found) == len(expected) > 10 and {tuple(r) for r in found} == expected


def test_stale_points(spark):
    rows = [(H.payload("on"), 1, 2 * DAY), (H.payload("edge"), 2, DAY), (H.payload("old"), 3, 0), (H.payload("old"), 3, 0),
            (H.payload("old", temp="?"), 4, 2 * DAY), (H.payload("late"), 5, DAY - 1), (None, 6, 2 * DAY)]
    stale = S.stale_points(H.messages(spark, rows), S.latest_reading_per_point(good(spark, rows)))
    assert {(r.point_id, r.silence_us) for r in stale.collect()} == {("old", 2 * DAY * 10**6), ("late", (DAY + 1) * 10**6)}
    assert S.stale_points(H.messages(spark, []), S.latest_reading_per_point(good(spark, []))).count() == 0


def test_gaps_in_rule_cover(spark):
    rules = H.rules(spark, [{"idAlert": 1, "idPom": "a"}, {"idAlert": 2, "idPom": "always"}])
    stamp = lambda s: at(s).isoformat() + "+00:00"
    edits = H.edits(spark, [(1, stamp(100), "D", {"idAlert": 1, "idPom": "a"}), (2, stamp(200), "I", {"idAlert": 3, "idPom": "a"}),
                            (3, stamp(300), "D", {"idAlert": 3, "idPom": "a"}), (4, stamp(300), "I", {"idAlert": 4, "idPom": "a"}),
                            (5, stamp(400), "D", {"idAlert": 4, "idPom": "a"}), (6, stamp(50), "I", {"idAlert": 5, "idPom": "new"})])
    times = {"a": [99, 100, 150, 199, 200, 300, 400, 500], "always": [0, 500], "new": [10, 49, 50], "never": [7]}
    rows = [(H.payload(p), 1000 * k + t, t) for k, (p, ts) in enumerate(times.items()) for t in ts]
    gaps = C.rule_coverage_gaps(good(spark, rows), RU.rule_history(rules, edits))
    text = lambda s: None if s is None else at(s).strftime("%Y-%m-%d %H:%M:%S")
    expected = {("a", 100, 200, 100, 199, 3), ("a", 400, None, 400, 500, 2), ("new", None, 50, 10, 49, 2), ("never", None, None, 7, 7, 1)}
    found = utc(gaps, "gap_from", "gap_to", "first_sent", "last_sent").select("point_id", "gap_from", "gap_to", "first_sent", "last_sent", "readings")
    assert {tuple(r) for r in found.collect()} == {(p, *map(text, t), n) for p, *t, n in expected}


def test_outcome_of_each_message(spark):
    rows = [(H.payload(), 1), (H.payload(), 1), (H.payload(rms="x"), 2), ("{", 3), (None, 4)]
    outcomes = S.message_outcomes(R.classify_messages(H.messages(spark, rows)))
    assert sorted((r.offset, r.reason, r.metric_reason) for r in outcomes.collect()) == [
        (1, None, None), (2, None, "bad_number"), (3, "malformed_json", None), (4, "null_payload", None)]
    assert {(r.reason, r.n) for r in S.reject_counts(outcomes).collect()} == {("bad_number", 1), ("malformed_json", 1), ("null_payload", 1)}


def test_one_alert_per_batch_over_several_deliveries(spark, tmp_path):
    """Three files, delivered one by one, hold parts of the same 30-second batch; the last record has the greatest offset."""
    for rows in ([(H.payload("a"), 5, 1), (H.payload("b"), 9, 2)], [(H.payload("a"), 7, 3), (H.payload("a"), 20, 60)], [("{", 30, 61)]):
        H.messages(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "sensor_messages.parquet"))
    H.rules(spark, [{"idAlert": 1, "idPom": "b"}]).write.parquet(str(tmp_path / "alert_rules.parquet"))
    sinks = PS.run_alert_job(spark, str(tmp_path), last_per_batch=True, files_per_batch=1)
    assert sinks.alerts.read(spark).select("epoch").distinct().count() == 3
    found = PS.A.newest_per_batch(sinks.alerts.read(spark)).orderBy("batch_id").collect()
    assert [r.alert_message[:2] for r in found] == ["b,", ""]


def test_rules_are_loaded_once_per_batch(spark, tmp_path):
    source, loads = str(tmp_path / "in"), []
    for offset in (1, 2):
        H.messages(spark, [(H.payload("a"), offset)]).coalesce(1).write.mode("append").parquet(source)

    def edited_rules():
        loads.append(H.rules(spark, [{"idAlert": len(loads) + 1, "idPom": "a"}]))
        return loads[-1]

    sinks = PS.folder_sinks(str(tmp_path / "out"))
    query = PS.J.start_alert_job(spark, ["plant-north.vibration"], edited_rules, sinks, str(tmp_path / "checkpoint"),
                                 path=source, files_per_batch=1, bounded=True)
    query.awaitTermination()
    assert len(loads) == 2
    assert sorted(r.rule_id for r in sinks.alerts.read(spark).collect()) == [1, 2]
