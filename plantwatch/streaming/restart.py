"""Stopping a streaming job at a chosen point and resuming it from its checkpoint.

A job whose checkpoint records offsets and batch numbers, and whose sinks
replace a batch's output when that batch runs again, must give the same output
whether it runs once or is stopped and restarted any number of times. These
helpers stop a job at a chosen micro-batch, either before the batch writes
anything or after all of its writes but before Spark commits it, and then run
it again on the same checkpoint until the input is drained.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from plantwatch.streaming.runner import Handler, run_bounded

STOP_MARKER = "job stopped on purpose at batch"


class JobStopped(Exception):
    pass


def stop_at(handler: Handler, epoch: int, after_writes: bool = True) -> Handler:
    """``handler`` that halts the query at batch ``epoch``.

    With ``after_writes`` the batch's output is fully written first, so the
    resumed run must replace it rather than add to it; otherwise the stop comes
    before the batch touches any sink.
    """
    def run(batch: DataFrame, e: int) -> None:
        if e == epoch:
            if after_writes:
                handler(batch, e)
            raise JobStopped(f"{STOP_MARKER} {e}")
        handler(batch, e)
    return run


def run_with_restart(make_stream: Callable[[], DataFrame], handler: Handler, checkpoint: str,
                     epoch: int, after_writes: bool = True) -> bool:
    """Run until stopped at ``epoch``, then resume on the same checkpoint until drained.

    ``make_stream`` builds the source anew, as a restarted process would.
    Returns whether the stop happened (it does not when the input runs out first).
    Any failure other than the planned stop is raised.
    """
    stopped = False
    try:
        run_bounded(make_stream(), stop_at(handler, epoch, after_writes), checkpoint)
    except Exception as err:
        if STOP_MARKER not in str(err):
            raise
        stopped = True
    run_bounded(make_stream(), handler, checkpoint)
    return stopped
