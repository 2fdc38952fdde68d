"""Operators checked on small rows built here, including awkward ones, against brute force
or known answers."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from tenantflow.functions import expr as X
from tenantflow.operators import joins, layout, policy, similarity
from tenantflow.plans import matching


def test_size_pretty_known_values(spark):
    df = spark.createDataFrame([(0,), (10239,), (10240,), (5382831,), (41691786,), (None,)], "b long")
    got = [r[0] for r in df.select(X.size_pretty("b")).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "5257 kB", "40 MB", None]


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(1,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    empty = spark.createDataFrame([], "k long")
    assert sorted(r[0] for r in joins.not_in(left, right, "k", "k").collect()) == [2]
    assert joins.not_in(left, with_null, "k", "k").count() == 0
    assert joins.not_in(left, empty, "k", "k").count() == 3


def test_network_join_is_strict_and_nested(spark):
    nets = spark.createDataFrame(
        [("0.0.0.0/0",), ("10.0.0.0/8",), ("10.1.0.0/16",), ("10.1.2.3/32",), ("bad",)], "addrs string"
    )
    rows = spark.createDataFrame([(1, "10.1.2.3"), (2, "11.0.0.1"), (3, "999.1.1.1"), (4, None)], "id int, ip string")
    got = joins.network_join(rows, "ip", joins.parse_networks(nets)).select("id", "addrs").collect()
    assert sorted(map(tuple, got)) == [
        (1, "0.0.0.0/0"), (1, "10.0.0.0/8"), (1, "10.1.0.0/16"), (2, "0.0.0.0/0"),
    ]


def test_policy_needs_a_tenant(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "company_id long, state string")
    with pytest.raises(policy.MissingTenantError):
        policy.tenant_rows(df, {})
    assert policy.tenant_rows(df, {"tenant_id": 2}).count() == 1
    assert policy.visible_to_roles(df, ["nobody"]).count() == 0
    assert policy.visible_to_roles(df, ["admin"]).count() == 3


def _trigrams(name):
    import re

    grams = set()
    for w in [w for w in re.split(r"[^\w]+|_", name.strip().lower()) if w]:
        p = "  " + w + " "
        grams.update(p[i : i + 3] for i in range(len(p) - 2))
    return grams


def test_jaccard_pairs_match_brute_force(spark):
    names = ["Nova Rapid Works", "nova rapid work", "Cozy Sale Works", "cozy sale", "Café Tokyo", "cafe tokyo", "", "x"]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    sets = df.select("id", matching.name_trigrams(F.col("name")).alias("tg"))
    got = {(r[0], r[1]) for r in similarity.jaccard_pairs(sets, "id", "tg", 0.3).collect()}
    want = set()
    for (i, a), (j, b) in itertools.combinations(enumerate(names), 2):
        ta, tb = _trigrams(a), _trigrams(b)
        if ta and tb and len(ta & tb) / len(ta | tb) >= 0.3:
            want.add((i, j))
    assert got == want


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_pairs_match_brute_force(spark):
    words = ["harbor4895", "harbor4896", "harbr4895", "harbor4895_", "ab", "abc", "a", "", "sunny7002", "suny7002x"]
    df = spark.createDataFrame(list(enumerate(words)), "id long, s string")
    got = {(r[0], r[1], r[2]) for r in similarity.edit_distance_pairs(df, "id", "s", 2).collect()}
    want = {
        (i, j, _lev(a, b))
        for (i, a), (j, b) in itertools.combinations(enumerate(words), 2)
        if _lev(a, b) <= 2
    }
    assert got == want


def _hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_radius_pairs_match_brute_force(spark):
    pts = [(0.0, 179.9), (0.0, -179.9), (89.9, 0.0), (89.9, 120.0), (10.0, 10.0), (10.3, 10.0), (None, 1.0)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "id long, lat double, lon double")
    got = {(r[0], r[1]) for r in similarity.radius_pairs(df, "id", "lat", "lon", 50.0).collect()}
    want = {
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(pts), 2)
        if a[0] is not None and b[0] is not None and _hav(a, b) <= 50.0
    }
    assert got == want


def test_interval_overlap_pairs(spark):
    t = dt.datetime(2026, 11, 1)
    rows = [
        (1, "n", t, t + dt.timedelta(hours=3)),
        (2, "n", t + dt.timedelta(hours=2), t + dt.timedelta(hours=4)),
        (3, "n", t + dt.timedelta(hours=3), t + dt.timedelta(hours=5)),
        (4, "m", t, t + dt.timedelta(hours=9)),
        (5, "n", t + dt.timedelta(hours=1), t + dt.timedelta(hours=1)),
    ]
    df = spark.createDataFrame(rows, "id long, node string, s timestamp_ntz, e timestamp_ntz")
    got = {(r[0], r[1], r[2]) for r in joins.interval_overlap_pairs(df, "id", "s", "e", "node").collect()}
    assert got == {(1, 2, 3_600_000.0), (2, 3, 3_600_000.0)}


def test_small_tenants_are_written_by_several_tasks(spark):
    rows = spark.range(4000).selectExpr("id", "if(id < 2000, 0, id % 40) AS tenant")
    together = layout.together_by_tenant(rows, "tenant", rows_per_file=500)
    tasks = together.withColumn("task", F.spark_partition_id()).groupBy("tenant").agg(F.collect_set("task"), F.count("*")).collect()
    assert len({t for _, own, _ in tasks for t in own}) > 4
    assert {len(own) for tenant, own, _ in tasks if tenant} == {1}
    assert 1 < max(len(own) for tenant, own, _ in tasks if not tenant) <= 5
    assert sum(n for *_, n in tasks) == 4000
