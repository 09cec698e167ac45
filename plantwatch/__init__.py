"""plantwatch: equipment-monitoring jobs on Spark.

Sensor gateways publish JSON vibration and temperature readings to message
topics. This package flattens them, sets malformed ones aside with a reason,
joins each reading to the alert thresholds of its measurement point, flags the
limits it crosses, publishes event and alert records, archives the raw
messages, and keeps the threshold table in step with its change log. Every
step is a DataFrame-to-DataFrame function, so the same code serves bounded
backfills over captured tables and Structured Streaming jobs.
"""

__version__ = "0.1.0"
