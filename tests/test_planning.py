"""Effects of rule edits and forecasts of limits, on readings made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import helpers as H
from plantwatch.operators import edit_impact as EI, forecast as FC, readings as R, rules as RU, thresholds as TH
from plantwatch.schemas import RULE_COLUMNS

STAMP = "2026-03-02T00:00:{:02}+00:00"


def good(spark, rows):
    return R.with_metrics(R.parse_readings(H.messages(spark, rows))).where(F.col("reason").isNull())


def test_edit_impact_matches_a_plain_count(spark):
    rng = random.Random(6)
    limit = lambda: rng.choice([None, float("nan"), float("inf"), 0.0, 2.0, 3.0, 5.0, 6.5, 9.0])
    rule = lambda i: {c: limit() for c in RULE_COLUMNS[3:]} | {"idAlert": i, "idPom": rng.choice(["a", "a", "b", None])}
    number = lambda: rng.choice(["NaN", "Infinity", "-Infinity", "0", "2", "2.5", "3", "4", "5", "6.5", "7", "9", "11"])
    readings = good(spark, [(H.payload(rng.choice("abc"), number(), number(), number()), i) for i in range(200)]).persist()
    start = [rule(i) for i in range(3)]
    log = [(seq, STAMP.format(seq // 2), rng.choice("UUUID"), rule(rng.randrange(5))) for seq in range(1, 40)]
    got = {r.change_seq: tuple(r)[3:] for r in EI.edit_impact(readings, H.rules(spark, start), H.edits(spark, log + log[:3])).collect()}
    table, sides = {r["idAlert"]: r for r in start}, []
    for seq, _, op, new in log:
        sides.append((2 * seq, table.pop(new["idAlert"], None)))
        if op != "D":
            table[new["idAlert"]] = new
            sides.append((2 * seq + 1, new))
    flagged = TH.flag_pairs(TH.match_rules(readings, RU.normalize_rules(H.rules(spark, [r | {"idAlert": i} for i, r in sides if r]))))
    hits = {}
    for r in flagged.where(TH.any_flag()).collect():
        hits.setdefault(r.rule_id, set()).add(r.offset)
    for seq, *_ in log:
        before, after = hits.get(2 * seq, set()), hits.get(2 * seq + 1, set())
        assert got[seq] == (len(before), len(after), len(after - before), len(before - after))
    assert len(got) == len(log) and any(c > 0 for *_, c in got.values())


def test_forecast(spark):
    day = 86_400
    rows = [(H.payload("up", temp=str(t), gpk="3", rms=str(9 - t)), t, t * day) for t in range(5)] + [(H.payload("up", temp="NaN"), 9, 30 * day)]
    rows += [(H.payload("close", temp=str(t)), 20 + t, 5 + t * 1e-6) for t in range(3)] + [(H.payload("once"), 40, 0), (H.payload("once"), 41, 0)]
    rules = H.rules(spark, [{"idAlert": 1, "idPom": "up", "TempAlertMax": 10.0, "GpkAlertMax": 3.0, "RmsAlertMax": 50.0}, {"idAlert": 2, "idPom": "once"},
                            {"idAlert": 3, "idPom": "up", "TempAlertMax": float("nan"), "GpkAlertMax": 4.0, "RmsAlertMax": float("-inf")},
                            {"idAlert": 4, "idPom": "close", "TempAlertMax": 3.0}, {"idAlert": 5, "idPom": None}])
    got = {(r.rule_id, r.metric): r for r in FC.limit_forecast(good(spark, rows), RU.normalize_rules(rules)).collect()}
    assert {i for i, _ in got} == {1, 3, 4} and len(got) == 9
    r = got[1, "temperature"]
    assert (r.values_n, r.slope_per_day, r.level, r.days_to_limit) == (5, pytest.approx(1), pytest.approx(4), pytest.approx(6))
    # The sixth reading has no finite temperature, but its gpk of 1 and rms of 0.5 count.
    slope, base = np.polyfit([0, 1, 2, 3, 4, 30], [9, 8, 7, 6, 5, 0.5], 1)
    assert (got[1, "rms"].slope_per_day, got[1, "rms"].level, got[1, "rms"].days_to_limit) == (pytest.approx(slope), pytest.approx(base + 30 * slope), None)
    assert got[3, "temperature"].days_to_limit is None and got[3, "rms"].days_to_limit == 0
    assert got[4, "temperature"].slope_per_day == pytest.approx(day * 1e6) and got[4, "temperature"].days_to_limit == pytest.approx(1e-6 / day)
    assert (got[4, "gpk"].slope_per_day, got[4, "gpk"].level, got[4, "gpk"].days_to_limit) == (0, 1, 0)
