from helpers import edits, rules
from plantwatch.operators import rules as RU

BASE = [{"idAlert": 1, "idPom": "p1", "TempAlertMax": 10.0},
        {"idAlert": 2, "idPom": "p2", "TempAlertMax": 20.0},
        {"idAlert": 3, "idPom": "p3", "TempAlertMax": 30.0}]


def _table(df):
    return {r["idAlert"]: (r["idPom"], r["TempAlertMax"]) for r in df.collect()}


def test_latest_edit_decides_and_deletes_remove(spark):
    e = edits(spark, [
        (10, "2026-03-03T00:00:00+00:00", "U", {"idAlert": 1, "idPom": "p1", "TempAlertMax": 11.0}),
        (5, "2026-03-04T00:00:00+00:00", "U", {"idAlert": 1, "idPom": "p1", "TempAlertMax": 12.0}),
        (11, "2026-03-04T00:00:00+00:00", "U", {"idAlert": 2, "idPom": "p2", "TempAlertMax": 21.0}),
        (12, "2026-03-04T00:00:00+00:00", "U", {"idAlert": 2, "idPom": "p2", "TempAlertMax": 22.0}),
        (13, "2026-03-05T00:00:00+00:00", "D", {"idAlert": 3}),
        (13, "2026-03-05T00:00:00+00:00", "D", {"idAlert": 3}),
        (14, "2026-03-05T00:00:00+00:00", "I", {"idAlert": 4, "idPom": "p4", "TempAlertMax": 40.0}),
    ])
    now = _table(RU.rules_as_of(rules(spark, BASE), e))
    # the later change_ts wins over the greater change_seq; ties go to change_seq
    assert now == {1: ("p1", 12.0), 2: ("p2", 22.0), 4: ("p4", 40.0)}
    before = _table(RU.rules_as_of(rules(spark, BASE), e, "2026-03-03T12:00:00Z"))
    assert before == {1: ("p1", 11.0), 2: ("p2", 20.0), 3: ("p3", 30.0)}


def test_history_intervals(spark):
    e = edits(spark, [
        (1, "2026-03-03T00:00:00+00:00", "U", {"idAlert": 1, "idPom": "p1", "TempAlertMax": 11.0}),
        (2, "2026-03-05T00:00:00+00:00", "D", {"idAlert": 1}),
    ])
    h = RU.rule_history(rules(spark, BASE[:1]), e).orderBy("from_seq").collect()
    assert [(r["from_seq"], r["TempAlertMax"]) for r in h] == [(0, 10.0), (1, 11.0)]
    assert h[0]["valid_from"] is None and h[0]["valid_to"] == h[1]["valid_from"]
    assert h[1]["valid_to"] is not None


def test_normalize_reads_null_as_zero_or_keeps_it(spark):
    r = rules(spark, [{"idAlert": 1, "idPom": "p1", "TempAlertMax": 0.7}])
    zero = RU.normalize_rules(r).first()
    assert zero["temperature_alert_min"] == 0.0 and abs(zero["temperature_alert_max"] - 0.7) < 1e-6
    assert RU.normalize_rules(r, nulls="ignore").first()["temperature_alert_min"] is None


def test_duplicates_and_orphans(spark):
    r = rules(spark, [{"idAlert": 7, "idPom": "p"}, {"idAlert": 5, "idPom": "p"}, {"idAlert": 9, "idPom": "q"}])
    dups = {x["idAlert"]: (x["group_first"], x["copies"]) for x in RU.duplicate_rules(r).collect()}
    assert dups == {7: (5, 2), 5: (5, 2)}
    e = edits(spark, [(1, "2026-03-03T00:00:00+00:00", "U", {"idAlert": 42}),
                      (2, "2026-03-03T00:00:00+00:00", "D", {"idAlert": 9}),
                      (3, "2026-03-04T00:00:00+00:00", "D", {"idAlert": 9})])
    assert sorted(x["change_seq"] for x in RU.orphan_rule_edits(r, e).collect()) == [1, 3]
