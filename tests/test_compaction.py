"""Merging archive folders by day, and captured offset ranges. All messages are made up for the tests."""

import random
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

import helpers as H
from plantwatch.operators.offsets import captured_ranges
from plantwatch.sinks import archives as AR
from plantwatch.sinks.compaction import merge_days, merged_folders, read_days

DAY = 86_400


def test_merging_neither_loses_nor_repeats_lines(spark, tmp_path, monkeypatch):
    root, target, wanted = str(tmp_path / "archive"), str(tmp_path / "days"), []

    def archive(epoch, *sent):
        AR.write_archive(AR.archive_lines(H.messages(spark, [(t, 100 * epoch + i, s) for i, (t, s) in enumerate(sent)]), "key_value"), root, epoch)
        wanted.extend((date(2026, 3, 2 + int(s + 5) // DAY), line) for t, s in sent for line in f"k\t{t}".splitlines())

    def lines():
        return sorted((r.day, r.line) for r in read_days(spark, root, target).collect())

    archive(0, (" a \n\n b", 0), ("same", 1), ("same", 2), ("next day", DAY), ("", 40))
    assert lines() == sorted(wanted)
    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "parquet", lambda *_, **__: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            merge_days(spark, root, target)
    assert lines() == sorted(wanted)
    archive(1, ("late", 3), ("third day", 2 * DAY))
    assert merge_days(spark, root, target) and lines() == sorted(wanted)
    assert not merge_days(spark, root, target) and lines() == sorted(wanted)
    archive(2, ("later still", 4), ("same", 5))
    assert lines() == sorted(wanted)
    assert merge_days(spark, root, target) and lines() == sorted(wanted)
    assert sorted((r.epoch, r.run) for r in merged_folders(spark, target).distinct().collect()) == [(0, 1), (0, 1), (0, 1), (1, 1), (1, 1), (2, 2)]
    first = next((tmp_path / "days" / "days" / "day=2026-03-02" / "run=1").glob("part-*")).read_text()
    assert "k\t a \n\n b\n" in first


def test_captured_ranges_match_a_plain_scan(spark):
    rng = random.Random(4)
    kept = {(t, o) for t in ("plant-a", "plant-b") for o in range(90) if rng.random() < 0.8} | {("plant-c", o) for o in range(7, 60)} | {("plant-d", 5)}
    got = captured_ranges(H.messages(spark, [(None, o, 0, t) for t, o in kept] * 2), offsets_per_block=16).collect()
    wanted = []
    for topic in sorted({t for t, _ in kept}):
        last = None
        for o in sorted(o for t, o in kept if t == topic):
            if last is not None and o == last + 1:
                wanted[-1][2] = o
            else:
                wanted.append([topic, o, o, None if last is None else o - last - 1])
            last = o
    assert sorted((r.topic, r.first_offset, r.last_offset, r.missing_before) for r in got) == sorted(map(tuple, wanted), key=lambda w: w[:2])
    assert sum(r.last_offset - r.first_offset + 1 for r in got) == len(kept)
    assert [r.missing_before for r in got if r.topic == "plant-c"] == [None]
