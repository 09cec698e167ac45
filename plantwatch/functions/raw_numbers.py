"""Exact spelling of numeric JSON leaves.

Spark's JSON readers re-render numbers (``1.230e+01`` comes back as ``12.3``), so
the lenient reading mode, which keeps a numeric leaf as the text the sender
wrote, reads those leaves with Python's ``json`` module inside an Arrow-batched
UDF. It is only fed the payloads that need it; every other row passes null.
"""

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F, types as T

from plantwatch.schemas import READING_FIELDS

# Ship this module's code with the UDF, so executors need not have the package
# installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_LEAVES_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])

# Key path of each reading leaf inside the JSON document.
_KEY_PATHS = {
    "status": ("status",),
    "end_date": ("end", "$date"),
    "gpk": ("globals", 0),
    "rms": ("globals", 1),
    "point_id": ("pom", "$oid"),
    "temperature": ("values", "exttemp"),
    "task_id": ("taskid", "$oid"),
    "factor": ("factor",),
}


class _Number(str):
    """Marks a leaf that was a JSON number, holding its text as written."""


def _walk(doc, path):
    node = doc
    for step in path:
        if isinstance(step, int):
            if not isinstance(node, list) or len(node) <= step:
                return None
        elif not isinstance(node, dict) or step not in node:
            return None
        node = node[step]
    return node if isinstance(node, _Number) else None


def raw_leaves_of(text):
    """The numeric leaves of one payload as written, None for the others; None if it does not parse."""
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_float=_Number, parse_int=_Number)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    return {f: (None if (v := _walk(doc, p)) is None else str(v)) for f, p in _KEY_PATHS.items()}


@F.pandas_udf(RAW_LEAVES_TYPE)
def raw_leaves(texts: pd.Series) -> pd.DataFrame:
    rows = [raw_leaves_of(t) or dict.fromkeys(READING_FIELDS) for t in texts]
    return pd.DataFrame(rows, columns=READING_FIELDS)
