"""Spells of devices, alerts on traffic, and tenants who leave. All rows are made up for the tests."""

import datetime as dt

import pytest

from tenantflow.plans import alerts, offboarding
from tenantflow.sources.tables import SCHEMAS
from tenantflow.streaming import spells

START = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def messages(spark, rows):
    """Rows of device, hour of the event, counter and hours until it was processed."""
    empty = dict.fromkeys(SCHEMAS["device_messages"].names)
    made = []
    for device, hour, counter, delay in rows:
        at = START + dt.timedelta(hours=hour)
        done = at + dt.timedelta(hours=delay)
        made.append(tuple((empty | {"device_id": device, "event_time": at, "counter": counter, "enqueued_at": at, "partition_id": 0, "processed_at": done}).values()))
    return spark.createDataFrame(made, SCHEMAS["device_messages"]).coalesce(1)


def found_spells(table):
    hours = lambda t: (t.astimezone(dt.timezone.utc) - START).total_seconds() / 3600
    return sorted((r.device_id, hours(r.started_at), hours(r.ended_at), r.messages) for r in table.collect())


def test_spells_are_emitted_once_over_restarts(spark, tmp_path):
    source, out, state = (str(tmp_path / x) for x in ("source", "out", "state"))
    first = [("a", 0, 1, 0), ("a", 0, 1, 1), ("a", 5.9, None, 0), ("a", 5.9, None, 0), ("a", 11.9, 3, 0), ("b", 12, 1, 0)]
    # 24 hours late counts, more doesn't, nor does a message from the future.
    later = [("b", 12, 2, 24), ("b", 13, 3, 24.1), ("b", 40, 4, -1), ("a", 60, 4, 0), ("b", 61, 5, 0)]
    want = [("a", 0, 5.9, 2), ("a", 11.9, 11.9, 1), ("a", 60, 60, 1), ("b", 12, 12, 2), ("b", 61, 61, 1)]
    messages(spark, first).write.parquet(source)
    spells.run_device_spells(spark, source, out, state, close_at_end=False)
    messages(spark, later).write.mode("append").parquet(source)
    assert found_spells(spells.run_device_spells(spark, source, out, state)) == want
    assert found_spells(spells.run_device_spells(spark, source, out, state)) == want


def test_alerts_report_spikes_and_silence(spark):
    # Two requests an hour for a week, then none, as many as expected, and nine.
    counts = [2] * 168 + [0, 2, 9]
    rows = [(1, START + dt.timedelta(hours=h, minutes=m)) for h, n in enumerate(counts) for m in range(n)]
    table = spark.createDataFrame(rows, "site_id int, ingest_time timestamp")
    found = alerts.unusual_hours(alerts.hourly_counts(table)).orderBy("hour").collect()
    assert [(r.request_count, r.direction) for r in found] == [(0, "drop"), (9, "spike")]
    assert (found[0].expected, found[0].deviation) == (2, 0)


@pytest.mark.parametrize("stop_at", ["export/ads", "remaining/companies", "remaining/ads"])
def test_offboarding_ends_alike_after_a_stop(spark, tmp_path, monkeypatch, stop_at):
    tables = {
        "companies": spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "id bigint, name string"),
        "ads": spark.createDataFrame([(1, 7), (1, 7), (2, 8), (None, 9)], "company_id bigint, id bigint"),
    }
    write_once, root = offboarding.write_once, str(tmp_path / "left")

    def stop(rows, root, step):
        if step == stop_at:
            raise KeyboardInterrupt
        return write_once(rows, root, step)

    with monkeypatch.context() as patched:
        patched.setattr(offboarding, "write_once", stop)
        with pytest.raises(KeyboardInterrupt):
            offboarding.offboard(tables, 1, root)
    if stop_at == "remaining/ads":  # this table has lost the tenant's rows already
        tables["companies"] = tables["companies"].where("id IS NULL OR id <> 1")
    parts = offboarding.offboard(tables, 1, root)
    rows = {name: [sorted(map(tuple, part.collect()), key=str) for part in pair] for name, pair in parts.items()}
    assert rows["companies"] == [[(1, "x")], [(2, "y"), (None, "z")]]
    assert rows["ads"] == [[(1, 7), (1, 7)], [(2, 8), (None, 9)]]
