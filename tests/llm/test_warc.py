import gzip
import hashlib
import zlib

import pytest

from airloom.llm.warc import archive_pages, digest, members, pack_record, read_archives, read_record, write_archives

PAGES = "page_id long, url string, html string, record string"


def test_archives_hold_each_payload_once(spark, tmp_path):
    rows = [(i, f"http://a.example/{i} x\n", "<p>same</p>", "x") for i in range(30)]
    rows += [(40, None, "größer", None), (41, "u", None, None), (42, "u", "", None), (None, "u", "", None), (None, "u", "alone", None)]
    rows += [(29, "again", "<p>same</p>", "x")]
    write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "warc"))
    got = read_archives(spark, str(tmp_path / "warc")).collect()
    assert sorted(str(r["page_id"]) for r in got) == sorted(str(r[0]) for r in rows)
    last = {}
    for page_id, _, html, _ in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    text = {digest(k.encode()): k for k in last}
    for r in got:
        html = text[r["payload_digest"]]
        kept = None if last[html] < 0 else last[html]
        assert r["payload_bytes"] == len(html.encode())
        if r["page_id"] == kept:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, html.encode())
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", kept, None)


def test_files_are_plain_gzip_even_with_records_of_16_mib(spark, tmp_path):
    big = "".join(hashlib.sha1(str(i).encode()).hexdigest() for i in range(430_000))
    write_archives(spark.createDataFrame([(1, "u", big, ""), (2, "u", "small", "")], PAGES).coalesce(1), str(tmp_path / "warc"))
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("part-*"))
    assert whole.count(b"WARC/1.1\r\n") == 2 and big.encode() in whole
    assert {r["payload_bytes"] for r in read_archives(spark, str(tmp_path / "warc")).collect()} == {len(big), 5}


def test_damage_is_noticed():
    record = pack_record(1, "u", b"payload" * 20_000, None, "2000-01-01T00:00:00Z", 0)
    assert read_record(next(members(record)))["payload_bytes"] == 140_000
    with pytest.raises(ValueError, match="ends inside"):
        read_record(next(members(record[:-9000])))
    plain = zlib.decompress(record, wbits=31)
    with pytest.raises(ValueError, match="digest"):
        read_record([plain.replace(b"payloadpay", b"payloadPAY", 1)])
    with pytest.raises(ValueError, match="length"):
        read_record([plain + b"more"])


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert archive_pages(spark, str(tmp_path)).count() == 0
