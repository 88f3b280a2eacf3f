import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from airloom.llm.sharding import balanced_shards, document_size, shard_documents, write_shards


def stored(spark, rows, schema, folder, parts=3):
    spark.createDataFrame(rows, schema).repartition(parts).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def check(rows, shards, largest):
    by = defaultdict(list)
    for r in rows:
        by[r["shard"]].append(r)
    total = sum(r["size"] for r in rows)
    for shard, own in by.items():
        assert 0 <= shard < shards
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / shards) <= largest


def test_shards_are_balanced_gapless_and_whole(spark, tmp_path):
    rows = [(i, "x" * (i * 7 % 90), "kept") for i in range(400)] + [(None, None, None), (5, "", "kept"), (5, "", "kept"), (7, "y" * 900, "kept")]
    docs = stored(spark, rows, "doc_id long, text string, slot string", tmp_path / "in")
    out = balanced_shards(docs, document_size(), 8).withColumn("size", document_size()).collect()
    assert sorted(str(r["doc_id"]) for r in out) == sorted(str(r[0]) for r in rows)
    check(out, 8, 916)


def test_more_shards_than_rows_and_empty_table(spark, tmp_path):
    docs = stored(spark, [(1, "a"), (2, "b")], "doc_id long, text string", tmp_path / "in")
    assert sorted(r["shard"] for r in balanced_shards(docs, document_size(), 50).collect()) == [0, 25]
    assert balanced_shards(docs.where("doc_id > 9"), document_size(), 4).count() == 0
    assert {r["shard"] for r in balanced_shards(docs, F.lit(None), 4).collect()} == {0}


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = stored(spark, [(i, "t" * i) for i in range(60)], "doc_id long, text string", tmp_path / "in")
    write_shards(balanced_shards(docs, document_size(), 5), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 60 and back.select("shard").distinct().count() == 5


def test_documents_query_reports_sizes_and_checksums(spark, tmp_path):
    stored(spark, [(1, "é"), (2, None), (3, "abc")], "doc_id long, text string", tmp_path / "documents.parquet")
    got = {r["doc_id"]: r for r in shard_documents(spark, str(tmp_path)).collect()}
    assert (got[1]["size"], got[2]["size"]) == (18, 16)
    assert got[1]["text_crc32"] == zlib.crc32("é".encode()) and got[2]["text_crc32"] == 0
    assert {r["law"] for r in got.values()} == {"bytes"}
