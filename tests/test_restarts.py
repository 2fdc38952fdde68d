"""Rollups count every minute once, whatever stops or repeats them, and compaction keeps its limits."""

import datetime as dt
import glob

import pytest

from tenantflow.operators import layout, rollup
from tenantflow.sources.tables import SCHEMAS

START = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def requests(spark, first: int, last: int):
    """One request a minute, made up for the test."""
    rows = []
    for i in range(first, last):
        at = START + dt.timedelta(minutes=i, seconds=5)
        row = dict.fromkeys(SCHEMAS["http_requests"].names)
        rows.append(row | {"site_id": 1, "ingest_time": at, "received_at": at, "status_code": 200, "response_time_msec": 7})
    return spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMAS["http_requests"])


def minutes(table) -> list[int]:
    return sorted((r[0].astimezone(dt.timezone.utc) - START).seconds // 60 for r in table.select("minute_start").collect())


@pytest.mark.parametrize("crash", ["before the mark", "while the mark is written"])
def test_incremental_rollup_survives_a_crash(spark, tmp_path, monkeypatch, crash):
    log, out, mark = requests(spark, 0, 60), str(tmp_path / "out"), str(tmp_path / "mark")
    runs = [START + dt.timedelta(minutes=m) for m in (12, 24, 36, 48)]
    rollup.rollup_runs(spark, log, out, mark, runs[:2])

    def stop(spark, mark_path, new):
        if crash == "while the mark is written":
            (tmp_path / "mark" / rollup.run_id(new) / "_temporary").mkdir(parents=True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(rollup, "write_mark", stop)
        with pytest.raises(KeyboardInterrupt):
            rollup.rollup_runs(spark, log, out, mark, runs[2:])
    assert rollup.read_mark(spark, mark) == runs[1]
    rollup.rollup_runs(spark, log, out, mark, runs[2:])
    assert rollup.read_mark(spark, mark) == runs[3]
    assert minutes(spark.read.parquet(out)) == list(range(48))


@pytest.mark.parametrize("rows,files", [(1000, 10), (1001, 11), (0, 1)])
def test_compaction_fills_its_files(spark, tmp_path, rows, files):
    small, path = str(tmp_path / "small"), str(tmp_path / "compact")
    spark.range(rows).repartition(37).write.parquet(small)
    table = layout.compact(spark.read.schema("id bigint").parquet(small), path, 100)
    assert sorted(r.id for r in table.collect()) == list(range(rows))
    parts = glob.glob(f"{path}/part-*.parquet")
    assert len(parts) <= files
    assert all(spark.read.parquet(p).count() <= 100 for p in parts)
