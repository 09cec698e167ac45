"""Builders of small message and rule tables for the tests."""

import json
from datetime import datetime, timezone

from pyspark.sql import types as T

from plantwatch.schemas import MESSAGE_SCHEMA, RULE_SCHEMA

T0 = datetime(2026, 3, 2, 0, 0, 5, tzinfo=timezone.utc)


def payload(point="p1", temp="20.5", gpk="1.0", rms="0.5", **overrides) -> str:
    """A reading document of the gateway layout; the values are made up for the tests."""
    doc = {"status": "ok", "end": {"$date": "2026-03-02T00:00:00Z"}, "globals": [gpk, rms],
           "pom": {"$oid": point}, "values": {"exttemp": temp}, "taskid": {"$oid": "t1"}, "factor": "1"}
    doc.update(overrides)
    return json.dumps(doc)


def messages(spark, rows):
    """rows: (value text or None, offset[, seconds after T0[, topic]])."""
    out = []
    for r in rows:
        value, offset = r[0], r[1]
        secs = r[2] if len(r) > 2 else 0
        topic = r[3] if len(r) > 3 else "plant-north.vibration"
        ts = datetime.fromtimestamp(T0.timestamp() + secs, tz=timezone.utc)
        out.append((b"k", value.encode() if value is not None else None, topic, 0, offset, ts, 0))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def rules(spark, rows):
    """rows: dicts with idAlert, idPom and any threshold columns; others are null."""
    names = RULE_SCHEMA.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, RULE_SCHEMA)


def edits(spark, rows):
    """rows: (change_seq, change_ts string, op, rule dict)."""
    names = RULE_SCHEMA.fieldNames()
    data = [(seq, datetime.fromisoformat(ts), op, *[r.get(n) for n in names]) for seq, ts, op, r in rows]
    schema = T.StructType([T.StructField("change_seq", T.LongType()), T.StructField("change_ts", T.TimestampType()),
                           T.StructField("op", T.StringType()), *RULE_SCHEMA.fields])
    return spark.createDataFrame(data, schema)
