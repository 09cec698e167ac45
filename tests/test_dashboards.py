"""Dashboard tables kept batch by batch equal those of one pass over everything, in any order and after a restart."""

import random

import helpers as H
from pyspark.sql import functions as F

from plantwatch.operators import episodes as E, readings as R, rules as RU, stats as S, thresholds as TH
from plantwatch.streaming import dashboards as D, jobs as J
from plantwatch.streaming.runner import run_bounded
from plantwatch.streaming.restart import run_with_restart
from plantwatch.streaming.seen_offsets import first_deliveries
from plantwatch.sources.messages import read_messages


def rows_of(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*sorted(df.columns)).collect())


def test_tables_follow_the_stream(spark, tmp_path):
    rng = random.Random(1)
    rows = [(H.payload(point=rng.choice("ab"), temp=rng.choice(["1", "5", "9", "NaN", "x"]), gpk=str(rng.randint(0, 3)), rms=rng.choice(["0.1", "Infinity"])),
             i, rng.randrange(0, 4 * 3600, 300)) for i in range(160)]
    rules = H.rules(spark, [{"idAlert": 1, "idPom": "a", "TempAlertMax": 6.0, "GpkAlertMin": 1.0}, {"idAlert": 2, "idPom": "a", "TempAlertMax": 4.0},
                            {"idAlert": 3, "idPom": "b", "TempAlertMax": 8.0}])
    source, folder = str(tmp_path / "in"), str(tmp_path / "tables")
    rng.shuffle(rows)
    for i in range(4):
        H.messages(spark, rows[i::4]).coalesce(1).write.mode("append").parquet(source)
    stopped = run_with_restart(lambda: read_messages(spark, "plant-north.vibration", path=source, max_files_per_trigger=1),
                               J.dashboard_handler(lambda epoch: rules, folder), str(tmp_path / "checkpoint"), epoch=2)
    assert stopped and spark.read.parquet(f"{folder}/runs").select("epoch").distinct().count() == 4
    readings = R.with_metrics(R.parse_readings(spark.read.parquet(source))).where(F.col("reason").isNull())
    flagged = TH.flag_pairs(TH.match_rules(readings, RU.normalize_rules(rules)))
    for table, wanted in (("hourly_stats", S.hourly_point_stats(readings)), ("latest_readings", S.latest_reading_per_point(readings)),
                          ("flag_counts", S.flag_counts_per_hour(flagged))):
        assert rows_of(D.read_merged(spark, folder, table)) == rows_of(wanted)
    episodes = rows_of(D.read_episodes(spark, folder))
    assert episodes == rows_of(E.alert_episodes(flagged)) and len(episodes) > 10


def test_a_late_reading_splits_joins_and_extends(spark, tmp_path):
    rules, folder = H.rules(spark, [{"idAlert": 1, "idPom": "a", "TempAlertMax": 5.0, "TempAlertMin": -99.0, "GpkAlertMax": 99.0, "RmsAlertMax": 99.0,
                                     "GpkAlertMin": -99.0, "RmsAlertMin": -99.0, "TempEmergMin": -99.0, "GpkEmergMin": -99.0, "RmsEmergMin": -99.0,
                                     "TempEmergMax": 99.0, "GpkEmergMax": 99.0, "RmsEmergMax": 99.0}]), str(tmp_path / "tables")
    seen = []
    for epoch, (temp, minute) in enumerate([("9", 50), ("7", 130), ("1", 70), ("8", 65), ("6", 170)]):
        batch = H.messages(spark, [(H.payload("a", temp=temp), epoch, minute * 60)])
        J.dashboard_handler(lambda _: rules, folder, ["episodes"])(batch, epoch)
        found = D.read_episodes(spark, folder).withColumn("m", F.unix_seconds("started")).orderBy("started").collect()
        seen.append([(round((r.m - H.T0.timestamp()) / 60), r.readings, r.peak) for r in found])
    assert seen == [[(50, 1, 9.0)], [(50, 2, 9.0)], [(50, 1, 9.0), (130, 1, 7.0)], [(50, 2, 9.0), (130, 1, 7.0)], [(50, 2, 9.0), (130, 2, 7.0)]]


def test_a_long_capture_leaves_few_files_and_its_runs_are_read_once(spark, tmp_path):
    rules = H.rules(spark, [{"idAlert": 1, "idPom": "a", "TempAlertMax": 5.0}, {"idAlert": 2, "idPom": "a", "TempAlertMax": 7.0}, {"idAlert": 3, "idPom": None}])
    rows = [(H.payload("a", temp=str(i % 11)), i, i * 1200) for i in range(120)]  # three in each of 40 hours
    odd = [(None, 200), ("{", 201), (H.payload(None, temp="9"), 202), rows[3], rows[4]]  # made up: no text, broken text, no point, two copies
    source, folder = str(tmp_path / "in"), str(tmp_path / "tables")
    for part in ([(H.payload("without a rule"), 300)], rows + odd):
        H.messages(spark, part).coalesce(1).write.mode("append").parquet(source)
    stream = first_deliveries(read_messages(spark, "plant-north.vibration", path=source, max_files_per_trigger=1))
    run_bounded(stream, J.dashboard_handler(lambda epoch: rules, folder, ["episodes"]), str(tmp_path / "checkpoint"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list((tmp_path / "tables" / "moments").rglob("part-*"))) <= 40 + parts
    episodes = D.read_episodes(spark, folder)
    readings = R.with_metrics(R.parse_readings(spark.read.parquet(source))).where(F.col("reason").isNull())
    assert rows_of(episodes) == rows_of(E.alert_episodes(TH.flag_pairs(TH.match_rules(readings, RU.normalize_rules(rules)))))
    episodes.collect()
    assert "ReusedExchange" in episodes._jdf.queryExecution().executedPlan().toString()
