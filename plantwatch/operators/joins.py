"""Join helpers that broadcast a side only after its size has been checked."""

from pyspark.sql import DataFrame, functions as F

# Rows of a rule-like side that may be shipped to every executor. Rules are
# narrow (about 70 bytes each), so this stays far below executor memory.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Count at most ``max_rows + 1`` rows; cheap for a small side and bounded for a large one."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, max_rows: int | None = None, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when it has at most ``max_rows`` rows.

    Otherwise the plan is left to Catalyst: a shuffle join, with adaptive execution
    splitting skewed keys.
    """
    limit = DEFAULT_MAX_BROADCAST_ROWS if max_rows is None else max_rows
    side = F.broadcast(small) if is_small(small, limit) else small
    return big.join(side, on, how)
