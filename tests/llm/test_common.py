from airloom.llm import common
from airloom.llm.common import Scratch, among, start


def test_among_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id", "id * 2 as at", "cast(id as string) as block")
    wanted = spark.range(0, 20_000, 40).selectExpr("id as other")
    got = among(rows.union(spark.sql("select null, 1L, 'x'")), "id", wanted)
    assert got.columns == rows.columns
    ids = [r["id"] for r in got.collect()]
    assert set(range(0, 20_000, 40)) <= set(ids) and 500 <= len(ids) < 520


def test_among_nothing(spark):
    assert among(spark.range(10), "id", spark.range(0)).count() == 0


def test_making_room_forgets_what_was_kept():
    made = []
    make = lambda: made.append(1) or len(made)
    assert [common.kept("words", make), common.kept("words", make)] == [1, 1]
    common.make_room()
    assert common.kept("words", make) == 2
    common.make_room()


def test_small_tables_are_gathered_in_one_partition(spark):
    table = Scratch(start(spark), "test").gather(spark.range(100).repartition(7), "ids")
    assert table.rdd.getNumPartitions() == 1 and table.count() == 100
