"""Unpacking xz-compressed message values.

Neither Spark nor its codecs read a single xz container held in a binary
column, so the unpacking runs in an Arrow-batched UDF with Python's ``lzma``.
A value counts only when it is exactly one complete xz stream whose integrity
check passes; anything else (cut short, a flipped byte, plain text, trailing
bytes) is a corrupt payload. So is one that unpacks to more than any reading
could hold: a few kilobytes may stand for gigabytes and end the worker.
"""

import lzma
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F, types as T

# Ship this module's code with the UDF, so executors need not have the package
# installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_UNPACKED = 16 << 20  # bytes of one payload; gateways send a few kilobytes
MAX_DECODER_MEMORY = 128 << 20  # enough for the strongest standard preset

UNPACKED_TYPE = T.StructType([T.StructField("payload", T.BinaryType()),
                              T.StructField("ok", T.BooleanType())])


def unpack_xz(data):
    """The unpacked bytes of one xz container, or None when it is not one intact container."""
    if data is None:
        return None
    d = lzma.LZMADecompressor(format=lzma.FORMAT_XZ, memlimit=MAX_DECODER_MEMORY)
    try:
        out = d.decompress(bytes(data), MAX_UNPACKED)
        if not d.eof and not d.needs_input:  # the end may follow without more text
            out += d.decompress(b"", 1)
    except lzma.LZMAError:
        return None
    if not d.eof or d.unused_data or len(out) > MAX_UNPACKED:
        return None
    return out


@F.pandas_udf(UNPACKED_TYPE)
def unpack_values(values: pd.Series) -> pd.DataFrame:
    out = [unpack_xz(v) for v in values]
    return pd.DataFrame({"payload": out, "ok": [o is not None for o in out]})
