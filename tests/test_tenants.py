"""Writes under a tenant's policy, and a table split by tenant and put together again."""

from tenantflow.operators import layout
from tenantflow.plans import governance

CAMPAIGNS = "id bigint, company_id bigint, state string"


def test_writer_may_not_take_over_rows_of_others(spark, tmp_path):
    target = spark.createDataFrame([(1, 1, "paused"), (2, 2, "paused"), (3, None, "paused")], CAMPAIGNS)
    batch = spark.createDataFrame([(1, 1, "on"), (2, 1, "on"), (3, 1, "on"), (4, 2, "on"), (5, None, "on"), (6, 1, "on")], CAMPAIGNS)
    bad = governance.policy_write_check(batch, 1, target, str(tmp_path / "refused"))
    assert sorted(map(tuple, bad.collect())) == [
        (2, 1, "other_tenant"), (3, 1, "other_tenant"), (4, 2, "other_tenant"), (5, None, "null_tenant"),
    ]
    assert not (tmp_path / "refused").exists()
    assert governance.policy_write_check(batch.where("id IN (1, 6)"), 1, target, str(tmp_path / "taken")).isEmpty()
    assert spark.read.parquet(str(tmp_path / "taken")).count() == 2


def test_split_tables_unite_to_the_same_rows(spark, tmp_path):
    rows = [(i, i % 3, "x") for i in range(20)] * 2
    shared, path = spark.createDataFrame(rows, CAMPAIGNS), str(tmp_path / "split")
    assert sorted(map(tuple, layout.split_by_tenant(shared, "company_id", path).collect())) == [(0, 14), (1, 14), (2, 12)]
    spark.createDataFrame([(99,)], "id bigint").write.parquet(f"{path}/company_id=7")  # lacks a column
    united = layout.union_tenants(spark, path, shared.schema)
    assert united.columns == shared.columns
    assert sorted(map(tuple, united.collect()), key=str) == sorted([*rows, (99, 7, None)], key=str)
