import tempfile

from helpers import edits, rules
from plantwatch.operators import rules as RU
from plantwatch.plans.rules import stream_rule_edits

BASE = [{"idAlert": 1, "idPom": "p1", "TempAlertMax": 10.0},
        {"idAlert": 2, "idPom": "p2", "TempAlertMax": 20.0}]

# Edits in arrival files: newer edits of a rule arrive before older ones, a
# delete arrives before an older update of the same rule, and one file repeats.
ARRIVALS = [
    [(5, "2026-03-05T00:00:00+00:00", "U", {"idAlert": 1, "idPom": "p1", "TempAlertMax": 15.0}),
     (6, "2026-03-05T00:00:00+00:00", "D", {"idAlert": 2})],
    [(2, "2026-03-03T00:00:00+00:00", "U", {"idAlert": 1, "idPom": "p1", "TempAlertMax": 12.0}),
     (3, "2026-03-03T00:00:00+00:00", "U", {"idAlert": 2, "idPom": "p2", "TempAlertMax": 22.0})],
    [(7, "2026-03-06T00:00:00+00:00", "I", {"idAlert": 3, "idPom": "p3", "TempAlertMax": 30.0}),
     (7, "2026-03-06T00:00:00+00:00", "I", {"idAlert": 3, "idPom": "p3", "TempAlertMax": 30.0})],
    [(4, "2026-03-06T00:00:00+00:00", "U", {"idAlert": 3, "idPom": "p3", "TempAlertMax": 31.0}),
     (8, "2026-03-06T00:00:00+00:00", "U", {"idAlert": 3, "idPom": "p3", "TempAlertMax": 33.0})],
]


def _write_arrivals(spark, folder):
    """Each append adds one file, so each arrival is one micro-batch of the stream."""
    for rows in ARRIVALS + ARRIVALS[:1]:
        edits(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _as_dict(df):
    return {r["idAlert"]: (r["idPom"], r["TempAlertMax"]) for r in df.collect()}


def test_stream_equals_latest_edits(spark):
    folder = f"{tempfile.mkdtemp(prefix='edits-')}/log"
    _write_arrivals(spark, folder)
    expected = _as_dict(RU.rules_as_of(rules(spark, BASE), spark.read.parquet(folder)))
    assert expected == {1: ("p1", 15.0), 3: ("p3", 33.0)}
    got = stream_rule_edits(spark, rules(spark, BASE), folder)
    assert _as_dict(got) == expected
    resumed = stream_rule_edits(spark, rules(spark, BASE), folder, restart_at=2)
    assert _as_dict(resumed) == expected
