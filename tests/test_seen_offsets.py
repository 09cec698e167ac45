"""Repeated deliveries: dropped across batches and restarts, with one range of offsets per block of an unbroken log."""

import numpy as np
from hypothesis import given, settings, strategies as st

import helpers as H
from plantwatch.sources.messages import read_messages
from plantwatch.streaming.jobs import capture_handler
from plantwatch.streaming.runner import run_bounded
from plantwatch.streaming.seen_offsets import OffsetRanges, first_deliveries


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 30), max_size=12), max_size=6))
def test_ranges_hold_what_was_added(batches):
    ranges, seen = OffsetRanges(), set()
    for batch in batches:
        new = ranges.add(np.array(batch, np.int64))
        assert new.tolist() == [o not in seen and o not in batch[:i] for i, o in enumerate(batch)]
        seen.update(batch)
    held = [set(range(a, b + 1)) for a, b in zip(ranges.firsts.tolist(), ranges.lasts.tolist())]
    assert sorted(o for r in held for o in r) == sorted(seen)
    assert all(a + 1 < b for a, b in zip(ranges.lasts.tolist(), ranges.firsts.tolist()[1:]))


def test_late_copies_are_dropped_after_a_restart(spark, tmp_path):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")

    def deliver(offsets, topic="plant-north.vibration"):
        H.messages(spark, [(None if o == 4 else str(o), o, 0.25, topic) for o in offsets]).coalesce(1).write.mode("append").parquet(source)
        stream = read_messages(spark, "plant-north.vibration plant-south.vibration", path=source)
        run_bounded(first_deliveries(stream, offsets_per_block=8), capture_handler(str(tmp_path / "out")), checkpoint)

    deliver([0, 1, 2, 3, 2, 17])
    deliver([5, 4, 3, 6, 7, 8, 9])
    deliver([0, 17, 17, 10], "plant-south.vibration")
    deliver(range(20))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.topic[6], r.offset) for r in out.collect()) == [("n", o) for o in range(20)] + [("s", 0), ("s", 10), ("s", 17)]
    sent = H.messages(spark, [("0", 0, 0.25)]).first()
    assert out.where("topic like '%north%' and offset = 0").select(*sent.__fields__).first() == sent
    state = spark.read.format("statestore").option("stateVarName", "seen").load(checkpoint)
    kept = {(r.key.topic[6], r.key.offset_block): (r.value.firsts, r.value.lasts) for r in state.select("key", "value").collect()}
    assert {k: v for k, v in kept.items() if k[0] == "n"} == {("n", 0): ([0], [7]), ("n", 1): ([8], [15]), ("n", 2): ([16], [19])}
