"""Column layouts shared by the operators.

The message layout is the one Spark's Kafka source produces; captured topics
stored as tables use it too, so a capture can be replayed as a stream.
"""

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A message is identified by where it sits in the log.
IDENTITY = ["topic", "partition", "offset"]

# Leaf fields of a reading, in the order they are checked and rendered.
READING_FIELDS = ["status", "end_date", "gpk", "rms", "point_id", "temperature", "task_id", "factor"]

METRICS = ["temperature", "gpk", "rms"]

# Threshold kinds in alert-line order.
LIMITS = ["alert_max", "alert_min", "emerg_max", "emerg_min"]

# Rule table column prefix of each metric.
RULE_PREFIX = {"temperature": "Temp", "gpk": "Gpk", "rms": "Rms"}

# Rule table suffix of each threshold kind.
RULE_SUFFIX = {"alert_max": "AlertMax", "alert_min": "AlertMin",
               "emerg_max": "EmergMax", "emerg_min": "EmergMin"}

RULE_SCHEMA = T.StructType(
    [T.StructField("idAlert", T.LongType()),
     T.StructField("idPom", T.StringType()),
     T.StructField("dateAlert", T.DateType())]
    + [T.StructField(RULE_PREFIX[m] + RULE_SUFFIX[k], T.FloatType())
       for m in ("gpk", "temperature", "rms") for k in LIMITS]
)

RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]

THRESHOLD_COLUMNS = [f"{m}_{k}" for m in METRICS for k in LIMITS]

FLAG_COLUMNS = [f"{c}_flag" for c in THRESHOLD_COLUMNS]
