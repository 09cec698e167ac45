"""Packed messages and event lines lead to the same alerts as plain messages. All payloads are made up for the tests."""

import lzma
import random

import helpers as H
from pyspark.sql import functions as F

from plantwatch.functions.packed import MAX_UNPACKED, unpack_xz
from plantwatch.plans import alerts as PA, lines as PL, packed as PP, readings as PR, streams as PS
from plantwatch.streaming import jobs as J


def test_only_whole_containers_of_bounded_size_unpack():
    packed = lzma.compress(b"text" * 100)
    assert unpack_xz(packed) == b"text" * 100 and unpack_xz(lzma.compress(b"")) == b""
    for bad in (None, b"", b"text", packed[:-5], packed + b"x", packed[:40] + b"#" + packed[41:]):
        assert unpack_xz(bad) is None
    assert len(unpack_xz(lzma.compress(bytes(MAX_UNPACKED)))) == MAX_UNPACKED
    assert unpack_xz(lzma.compress(bytes(MAX_UNPACKED + 1))) is None and unpack_xz(lzma.compress(bytes(1 << 30), preset=0)) is None


def write_tables(spark, folder):
    """The same readings as plain messages, as xz containers and as event lines, with faults in each."""
    rng = random.Random(8)
    texts = [H.payload(rng.choice("abc"), str(rng.randint(0, 9)), str(rng.randint(0, 9)), rng.choice(["1", "NaN", "?", "7"])) for _ in range(40)]
    rows = [*enumerate(texts), (40, "{"), (41, None), (42, texts[0]), (42, texts[0])]
    plain = H.messages(spark, [(t, i, i * 7) for i, t in rows])
    pack = F.udf(lambda v: None if v is None else lzma.compress(bytes(v)), "binary")
    plain.write.parquet(f"{folder}/sensor_messages.parquet")
    plain.withColumn("value", F.when(F.col("offset") == 3, F.col("value")).otherwise(pack("value"))).write.parquet(f"{folder}/packed_messages.parquet")
    H.rules(spark, [{"idAlert": i, "idPom": p, "TempAlertMax": 5.0, "TempEmergMax": 4.0 + i, "RmsAlertMin": 2.0} for i, p in enumerate("aabd")]).write.parquet(
        f"{folder}/alert_rules.parquet")
    lines = PR.format_event_lines(spark, folder).select("offset", F.col("event_line").cast("binary").alias("value"))
    lines = plain.dropDuplicates(["offset"]).drop("value").join(lines, "offset").withColumn("topic", F.lit("events"))
    lines.select(plain.columns).unionByName(H.messages(spark, [("too,short", 90, 0, "events"), ("", 91, 0, "events")])).write.parquet(f"{folder}/event_lines.parquet")


def test_all_routes_give_the_same_alerts(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder)
    alerts = lambda df: sorted((r.offset, r.rule_id, r.alert_line) for r in df.collect())
    wanted = alerts(PA.format_alert_lines(spark, folder))
    assert len(wanted) > 20
    assert alerts(PS.alert_job(spark, folder)) == alerts(PS.backfill_alert_job(spark, folder)) == alerts(PS.line_alert_job(spark, folder)) == wanted
    limits = PA.A.format_alert_lines(PA.flag_readings_emergency_limits(spark, folder))
    assert alerts(PS.packed_alert_job(spark, folder)) == [a for a in alerts(limits) if a[0] != 3]
    landed = lambda df: sorted((r.offset, r.point_id, r.temperature) for r in df.collect())
    assert landed(PS.packed_landing_job(spark, folder)) == [r for r in landed(PS.landing_job(spark, folder)) if r[0] != 3]
    reasons = {r.offset: r.reason for r in PP.decompress_payloads(spark, folder).where("reason is not null").collect()}
    assert reasons == {3: "corrupt_payload", 41: "null_payload"}
    bad = {r.offset for r in PR.extract_metrics(spark, folder).where("reason is not null").collect()}
    assert {r.offset for r in PL.line_rejects(spark, folder).collect()} == bad


def test_archive_job_does_not_look_for_copies_again(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(J.AR, "write_archive", lambda lines, *_: plans.append(lines._jdf.queryExecution().optimizedPlan().toString()))
    J.archive_handler("tuples", "key_values")(H.messages(spark, [(H.payload(), 1), (None, 2)]), 0)
    assert len(plans) == 2 and not any("Aggregate" in plan for plan in plans)
