"""Payloads, lines and archives at the edge of what is accepted. All inputs are made up for the tests."""

import json
from hashlib import sha256

import helpers as H
from pyspark.sql import functions as F

from plantwatch.functions.text import MICROS_PER_BATCH
from plantwatch.operators import lines as L, readings as R
from plantwatch.plans.streams import replay_folder
from plantwatch.schemas import METRICS
from plantwatch.sinks import archives as AR
from plantwatch.streaming.jobs import capture_handler
from plantwatch.streaming.runner import run_bounded


def test_text_beside_the_object_is_malformed(spark):
    good = H.payload()
    texts = [good, f" {good}\n", f"{good} {good}", good + "}", f"{good} junk }}", f"{good},{good}", f'{good},"end of payload"', f"[{good}]", f'{good},"end of payload"] junk',
             f'{good},"{sha256(good.encode()).hexdigest()}"] junk']
    rows = R.classify_messages(H.messages(spark, [(t, i) for i, t in enumerate(texts)])).select("offset", "reason").collect()
    assert {r.offset: r.reason for r in rows} == {0: None, 1: None} | dict.fromkeys(range(2, 10), "malformed_json")


def test_each_leaf_is_read_once(spark):
    flat = R.with_metrics(R.parse_readings(H.messages(spark, [(H.payload(), 0)]))).where(F.col("reason").isNull())
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get") < 20 and plan.count("regexp_replace") <= 6 * len(METRICS)


def test_lenient_reading_with_a_broken_escape(spark):
    text = json.dumps(json.loads(H.payload()) | {"factor": 1.50}).replace('"ok"', '"\\ud800"')
    rows = R.parse_readings(H.messages(spark, [(text, 0), (H.payload(factor=2), 1)]), lenient=True).collect()
    assert {r.offset: r.factor for r in rows}[1] == "2"


def test_only_trailing_commas_are_removed(spark):
    tokens = L.tokenize_lines(H.messages(spark, [("s,d,1,2,,\n", 0), ("s,d,1,2,,", 1), ("s,d,1,2,p,3", 2)]))
    assert {r.offset: len(r.fields) for r in L.split_fields(tokens).collect()} == {0: 7 - 1, 2: 6}


def test_archived_values_keep_their_line_breaks(spark, tmp_path):
    texts = ['{"a":\n 1,\n "b": 2}', "(x)\ny", None, "plain"]
    AR.write_archive(AR.archive_lines(H.messages(spark, [(t, i) for i, t in enumerate(texts)]), "tuple"), str(tmp_path / "a"), 0)
    back = AR.messages_from_tuples(spark, str(tmp_path / "a")).collect()
    assert sorted((r.value or b"-").decode() for r in back) == sorted(t or "-" for t in texts)
    assert {r.key for r in back} == {b"k"} and {r.timestamp.timestamp() * 1e6 % MICROS_PER_BATCH for r in back} == {0}


def test_a_late_copy_is_dropped_after_a_restart(spark, tmp_path):
    source, handed = str(tmp_path / "in"), str(tmp_path / "handed")
    for rows in ([("a", 0), ("b", 1)], [("a", 0), ("c", 2)]):
        H.messages(spark, rows).coalesce(1).write.mode("append").parquet(source)
        run_bounded(replay_folder(spark, source), capture_handler(handed), str(tmp_path / "checkpoint"))
    assert sorted(r.offset for r in spark.read.parquet(handed).collect()) == [0, 1, 2]


def test_an_archive_keeps_one_file_per_folder_and_a_retry_replaces_it(spark, tmp_path):
    root = tmp_path / "a"
    odd_name = lambda batch: AR.millis_folder(batch, "plant:50%", "txt")

    def archive(epoch, values):
        lines = AR.archive_lines(H.messages(spark, [(v, i, 30 * (i % 90)) for i, v in enumerate(values)]), "key_value", odd_name)
        AR.write_archive(lines, str(root), epoch)

    archive(0, [f"first try {i}" for i in range(180)])
    archive(0, [f"é {i}" for i in range(180)])
    archive(1, ["later"])
    files = [p.relative_to(root).parts for p in root.rglob("*") if p.is_file()]
    assert len(files) == 91 and len({(folder, epoch) for folder, epoch, _ in files}) == 91
    got = AR.read_archive(spark, str(root)).collect()
    assert sorted(r.line for r in got) == sorted(["k\tlater"] + [f"k\té {i}" for i in range(180)])
    assert all(r.batch.startswith("plant:50%-") and r.batch.endswith(".txt") for r in got)
