from pyspark.sql import functions as F

from helpers import messages, payload
from plantwatch.operators import readings as R
from plantwatch.streaming.jobs import classify_batch


def _by_offset(df, col):
    return {r["offset"]: r[col] for r in df.collect()}


def test_reasons_and_readings(spark):
    msgs = messages(spark, [
        (payload(), 1),
        (payload(), 1),                      # a repeated delivery counts once
        ("{not json", 2),
        (None, 3),
        (payload().replace('"factor": "1"', '"other": "1"'), 4),
        (payload(factor=7), 5),              # a number where a string is expected
        (payload() + " trailing", 6),
        ('{"status": "ok", "status": "x"}', 7),
    ])
    classified = R.classify_messages(msgs)
    reasons = _by_offset(classified, "reason")
    assert reasons == {1: None, 2: "malformed_json", 3: "null_payload", 4: "missing_field",
                       5: "wrong_type", 6: "malformed_json", 7: "malformed_json"}
    parsed = R.parse_readings(msgs).collect()
    assert len(parsed) == 1
    row = parsed[0]
    assert (row["point_id"], row["temperature"], row["gpk"], row["rms"]) == ("p1", "20.5", "1.0", "0.5")
    rejects = R.split_rejects(msgs)
    assert rejects.count() == 6


def test_lenient_accepts_numbers_as_spelled(spark):
    msgs = messages(spark, [('{"status": "ok", "end": {"$date": "d"}, "globals": [1.50, "2"], '
                             '"pom": {"$oid": "p"}, "values": {"exttemp": 3e2}, '
                             '"taskid": {"$oid": "t"}, "factor": "1"}', 1)])
    assert R.parse_readings(msgs).count() == 0
    row = R.parse_readings(msgs, lenient=True).collect()[0]
    assert row["gpk"] == "1.50" and row["temperature"] == "3e2"


def test_event_line_and_metrics(spark):
    msgs = messages(spark, [(payload(temp=" 89.999999 "), 1), (payload(temp="abc"), 2),
                            (payload(temp="NaN"), 3), (payload(temp="1f"), 4)])
    readings = R.parse_readings(msgs)
    line = R.format_event_lines(readings).where("offset = 1").first()["event_line"]
    assert line == "ok,2026-03-02T00:00:00Z,1.0,0.5,p1, 89.999999 ,t1,1"
    m = {r["offset"]: r for r in R.extract_metrics(readings).collect()}
    assert m[1]["temperature"] == 90.0 and m[1]["reason"] is None
    assert m[2]["temperature"] is None and m[2]["reason"] == "bad_number"
    assert m[3]["temperature"] != m[3]["temperature"] and m[3]["reason"] is None
    assert m[4]["reason"] == "bad_number"


def test_decode_replaces_invalid_utf8(spark):
    df = messages(spark, [("x", 1)]).withColumn("value", F.unhex(F.lit("61FF62")))
    assert R.decode_messages(df).first()["value_text"] == "a�b"


def test_jobs_hold_only_the_payloads_of_rejects(spark):
    msgs = messages(spark, [(payload(), 1), ("{not json", 2), (None, 3)])
    assert _by_offset(classify_batch(msgs), "payload") == {1: None, 2: "{not json", 3: None}
