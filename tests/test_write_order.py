"""Tests for write-order conflict detection, with hand-computed results."""

from catalogsift.operators.write_order import find_write_order_conflicts
from catalogsift.plans.impact import write_order_conflicts


def test_conflicts_use_only_first_writes_in_executable_code(spark, snapshot_of):
    definitions = {
        11: "update dbo.a; insert into [dbo].[B]; update dbo.a",
        12: "delete from dbo.b; select 1 from dbo.c; merge dbo.a",
        13: "/* update dbo.a */ truncate table dbo.b update dbo.c update dbo.a",
        14: "select 1 from dbo.b; update dbo.a; print 'update dbo.c'",
    }
    snapshot = snapshot_of(
        catalog_schemas=[("shop", 1, "dbo")],
        catalog_objects=[
            ("shop", n, 1, 0, name, "U ", None) for n, name in enumerate("abc", 1)
        ],
        catalog_definitions=[("shop", n, 1, text) for n, text in definitions.items()]
        * 2,
    )
    assert sorted(
        row[1:] for row in write_order_conflicts(spark, snapshot).collect()
    ) == [
        (11, 1, 2, 2, 12),
        (12, 2, 1, 1, 11),
        (13, 2, 1, 1, 11),
    ]


def test_avoids_pair_explosion_when_one_definition_writes_every_table(spark):
    # Definition -1 would produce five billion pairs. Each of the others writes two tables in
    # the opposite order.
    writes_df = spark.range(100_000).selectExpr(
        "'shop' AS db",
        "id AS table_id",
        "stack(2, -1L, id, id div 2, -id) AS (from_id, place)",
    )
    conflicts_df = find_write_order_conflicts(writes_df).selectExpr(
        "from_id = -1", "second_id - first_id", "opposed"
    )
    counts = conflicts_df.groupBy(conflicts_df.columns).count().collect()
    assert sorted(map(tuple, counts)) == [(False, -1, 1, 50_000), (True, 1, 1, 50_000)]
