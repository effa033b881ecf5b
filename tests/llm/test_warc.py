"""The audit of archive replicas finds exactly the damage that the test makes up."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.llm import warc


def test_audit_locates_damage(spark, tmp_path):
    pages = [(i, f"http://x/{i}", "\r\n\r\n".join(["p" * (i % 50)] * 9)) for i in range(400)] + [(400, None, None)]
    schema = "page_id long, url string, html string"
    records = warc.page_records(spark.createDataFrame(pages, schema)).withColumn("archive", F.lit("a")).coalesce(1)
    damaged = records.where("value not like '%page:77>%'").withColumn(
        "value", F.when(F.col("value").contains("page:5>"), F.concat("value", F.lit("more"))).otherwise(F.col("value"))
    )
    hashes = []
    for name, rows in (("first", records), ("copy", records), ("second", damaged)):
        warc.write_archives(rows, str(tmp_path / name))
        hashes.append(warc.record_hashes(warc.read_archives(spark, str(tmp_path / name))))
    first, copy, second = hashes
    assert first.count() == 401
    assert warc.audit_replicas(first, copy, range_bytes=4096, fanout=4).collect() == []
    found = warc.audit_replicas(first, second, range_bytes=4096, fanout=4).collect()
    assert {(r.record_id, r.status) for r in found} == {("<urn:page:5>", "changed"), ("<urn:page:77>", "missing_second")}
    assert warc.audit_replicas(first.limit(0), second.limit(0)).collect() == []


def test_pages_with_record_borders_come_back_whole(spark, tmp_path):
    """Made-up pages that hold borders, or whole records, of the archive format."""
    border = warc.END + warc.VERSION
    record = f"{border}WARC-Type: resource\r\nContent-Length: 2{warc.END}ab"
    pages = [border, f"a{border}b{border}", record, record * 3 + warc.END, warc.END, "", "é\n" + border + "é", "plain", None] * 2
    rows = spark.createDataFrame([(i % 11, "http://x", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    records = warc.page_records(rows)
    for name, written in (("one", records.coalesce(1)), ("many", records.repartition(3))):
        warc.write_archives(written, str(tmp_path / name))
        found = [r.value.split(warc.END, 1) for r in warc.read_archives(spark, str(tmp_path / name)).collect()]
        assert sorted(content for _, content in found) == sorted(html or "" for html in pages)
        assert all("WARC-Date: " in header for header, _ in found)


def test_damaged_records_stay_apart():
    """A record that lost its end does not take in the ones after it."""
    full = [f"Content-Length: 9{warc.END}{c * 9}" for c in "abc"]
    assert list(warc.whole_records([full[0][:-3], *full[1:]])) == [full[0][:-3], *full[1:]]
    assert list(warc.whole_records([*full[:2], full[2][:-3], "no header"])) == [*full[:2], full[2][:-3], "no header"]


def test_audit_of_repeated_ids_in_two_archives(spark, tmp_path):
    """Made-up archives; every record id occurs twice in each, and one copy is damaged in one of them."""
    pages = spark.createDataFrame([(i // 2, "u", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    records = warc.page_records(pages).coalesce(1)
    both = records.withColumn("archive", F.lit("a")).union(records.withColumn("archive", F.lit("b"))).coalesce(1)
    hit = (F.col("archive") == "b") & F.col("value").endswith("page 7")
    damaged = both.withColumn("value", F.when(hit, F.regexp_replace("value", "page 7", "pag# 7")).otherwise(F.col("value")))
    hashes = []
    for name, rows in (("first", both), ("second", damaged)):
        warc.write_archives(rows.sortWithinPartitions("archive"), str(tmp_path / name))
        hashes.append(warc.record_hashes(warc.read_archives(spark, str(tmp_path / name))))
    found = warc.audit_replicas(*hashes, range_bytes=512, fanout=2).collect()
    assert [(r.archive, r.record_id, r.status) for r in found] == [("b", "<urn:page:3>", "changed")]
