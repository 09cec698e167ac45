"""Rules edited while batches run: the version in force at an instant, and the same rules for a batch that runs again."""

import random

import pytest

import helpers as H
from pyspark.sql import functions as F

from plantwatch.operators import rules as RU
from plantwatch.operators.rule_versions import pair_in_force, version_arrays
from plantwatch.plans import streams as PS
from plantwatch.sources.messages import read_messages
from plantwatch.streaming import jobs as J
from plantwatch.streaming.restart import stop_at
from plantwatch.streaming.runner import run_bounded
from plantwatch.streaming.seen_offsets import first_deliveries
from plantwatch.streaming.pinned_rules import PinnedRules

STAMP = "2026-03-02T00:{:02}:{:02}+00:00"


def test_version_in_force_matches_a_plain_replay(spark):
    rng = random.Random(3)
    start = [{"idAlert": i, "idPom": rng.choice(["a", "b", None]), "TempAlertMax": float(i)} for i in range(4)]
    log = sorted((rng.randrange(300), seq, rng.choice("UUUID"), {"idAlert": rng.randrange(6), "idPom": rng.choice(["a", "a", "b"]), "TempAlertMax": 100.0 + seq})
                 for seq in range(1, 120))
    history = RU.rule_history(H.rules(spark, start), H.edits(spark, [(seq, STAMP.format(t // 60, t % 60), op, rule) for t, seq, op, rule in log]))
    readings = spark.createDataFrame([(p, t) for p in "abc" for t in range(-1, 302, 7)], "point_id string, t long").withColumn(
        "at", F.timestamp_micros(F.unix_micros(F.lit(STAMP.format(0, 0)).cast("timestamp")) + F.col("t") * 1_000_000))
    got = {(r.point_id, r.t, r.rule_id, r.temperature_alert_max) for r in pair_in_force(readings, history, "at").collect()}
    wanted = set()
    for t in range(-1, 302, 7):
        table = {r["idAlert"]: r for r in start}
        for when, _, op, rule in log:
            if when <= t:
                table.pop(rule["idAlert"], None)
                table |= {rule["idAlert"]: rule} if op != "D" else {}
        wanted |= {(r["idPom"], t, i, r["TempAlertMax"]) for i, r in table.items() if r["idPom"]}
    assert got == wanted
    assert version_arrays(history).groupBy("point_id", "rule_id").count().where("count > 1").count() == 0


def test_a_batch_that_runs_again_keeps_its_rules(spark, tmp_path):
    source, checkpoint, loads = str(tmp_path / "in"), str(tmp_path / "checkpoint"), []
    for offset in range(4):
        H.messages(spark, [(H.payload("a"), offset)]).coalesce(1).write.mode("append").parquet(source)

    def load():
        loads.append(1)
        return H.rules(spark, [{"idAlert": min(len(loads), 3), "idPom": "a"}])  # new rules at first, then the same again

    def run(wrap=lambda handler: handler):
        handler = J.pair_handler(PinnedRules(spark, load, str(tmp_path / "rules")), str(tmp_path / "out"))
        run_bounded(first_deliveries(read_messages(spark, "plant-north.vibration", path=source, max_files_per_trigger=1)), wrap(handler), checkpoint)

    with pytest.raises(Exception, match="stopped on purpose"):
        run(lambda handler: stop_at(handler, 1))
    run()
    out = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.epoch, r.rule_id) for r in out.collect()) == [(0, 1), (1, 2), (2, 3), (3, 3)]
    used = spark.read.parquet(str(tmp_path / "rules" / "used"))
    assert len(loads) == 4 and sorted((r.epoch, r.version) for r in used.collect()) == [(0, 0), (1, 1), (2, 2), (3, 2)]


def test_edits_apply_between_batches_of_one_run(spark, tmp_path):
    H.messages(spark, [(H.payload("a", temp="5"), 1, 0), (H.payload("a", temp="5"), 2, 40), (H.payload("b"), 3, 40)]).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    H.rules(spark, [{"idAlert": 1, "idPom": "a", "TempAlertMax": 9.0}]).write.parquet(str(tmp_path / "alert_rules.parquet"))
    H.edits(spark, [(1, STAMP.format(0, 59), "U", {"idAlert": 1, "idPom": "a", "TempAlertMax": 4.0}),
                    (2, STAMP.format(1, 0), "I", {"idAlert": 2, "idPom": "b"}), (3, STAMP.format(1, 1), "D", {"idAlert": 1})]).write.parquet(str(tmp_path / "rule_edits.parquet"))
    pairs = PS.match_current_rules(spark, str(tmp_path))
    assert sorted((r.offset, r.rule_id, r.temperature_alert_max) for r in pairs.collect()) == [(1, 1, 9.0), (2, 1, 4.0), (3, 2, 0.0)]
    lines = PS.alert_job_current_rules(spark, str(tmp_path))
    assert sorted((r.offset, r.rule_id, r.alert_line.split(",")[2]) for r in lines.collect()) == [(1, 1, "0"), (2, 1, "1"), (3, 2, "1")]
