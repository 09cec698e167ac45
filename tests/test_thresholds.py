import numpy as np
import pandas as pd

from helpers import messages, payload, rules
from plantwatch.operators import readings as R, rules as RU, thresholds as TH
from plantwatch.plans import alerts as PA, inputs as I
from plantwatch.schemas import IDENTITY, LIMITS, METRICS


def _flags(spark, temp, rule, emergency="bands"):
    msgs = messages(spark, [(payload(temp=temp), 1)])
    pairs = TH.match_rules(R.with_metrics(R.parse_readings(msgs)), RU.normalize_rules(rules(spark, [rule])))
    return TH.flag_pairs(pairs, emergency).first().asDict()


def test_alert_and_band_edges(spark):
    rule = {"idAlert": 1, "idPom": "p1", "TempAlertMax": 90.0, "TempEmergMax": 80.0,
            "TempAlertMin": -10.0, "TempEmergMin": 0.0}
    at_alert = _flags(spark, "90", rule)
    assert at_alert["temperature_alert_max_flag"] == 1 and at_alert["temperature_emerg_max_flag"] == 0
    in_band = _flags(spark, "80", rule)
    assert in_band["temperature_alert_max_flag"] == 0 and in_band["temperature_emerg_max_flag"] == 1
    low = _flags(spark, "-5", rule)
    assert low["temperature_emerg_min_flag"] == 1 and low["temperature_alert_min_flag"] == 0
    # 89.999999 rounds to the float 90 and crosses the alert limit
    assert _flags(spark, "89.999999", rule)["temperature_alert_max_flag"] == 1
    assert _flags(spark, "NaN", rule)["temperature_alert_max_flag"] == 0
    limits = _flags(spark, "95", rule, emergency="limits")
    assert limits["temperature_emerg_max_flag"] == 1 and limits["temperature_alert_max_flag"] == 1


def _brute_force_flags(metrics: pd.DataFrame, rules_pd: pd.DataFrame) -> pd.DataFrame:
    pairs = metrics.merge(rules_pd, on="point_id", how="inner")
    out = pairs[IDENTITY + ["rule_id"]].copy()
    for m in METRICS:
        v = pairs[m].to_numpy(np.float32)
        t = {k: pairs[f"{m}_{k}"].to_numpy(np.float32) for k in LIMITS}
        with np.errstate(invalid="ignore"):
            out[f"{m}_alert_max_flag"] = (v >= t["alert_max"]).astype(int)
            out[f"{m}_alert_min_flag"] = (v <= t["alert_min"]).astype(int)
            out[f"{m}_emerg_max_flag"] = ((v >= t["emerg_max"]) & (v < t["alert_max"])).astype(int)
            out[f"{m}_emerg_min_flag"] = ((v <= t["emerg_min"]) & (v > t["alert_min"])).astype(int)
    return out


def test_flag_readings_matches_brute_force(spark, tables):
    metrics = I.good_metrics(spark, tables).select(*IDENTITY, "point_id", *METRICS).toPandas()
    rules_pd = RU.normalize_rules(I.rules(spark, tables)).where("point_id is not null").toPandas()
    expected = _brute_force_flags(metrics, rules_pd)
    got = PA.flag_readings(spark, tables).select(*expected.columns).toPandas()
    keys = IDENTITY + ["rule_id"]
    expected = expected.sort_values(keys).reset_index(drop=True)
    got = got.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(expected) > 0
    pd.testing.assert_frame_equal(got, expected, check_dtype=False)
