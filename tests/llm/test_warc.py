import gzip
from hashlib import sha256

import pytest

from wordsift.llm import jobs, warc
from wordsift.plans.storage import new_folder

PAGES = "page_id bigint, url string, html string"
LONG = "<p>möglich</p>\r\n\r\nWARC/1.1\r\n" * 20


def resolved(rows):
    """Expected figures of each page, by plain Python."""
    first = {}
    for page, _, html in sorted(rows):
        first.setdefault(html or "", page)
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        kept = len(data) < 100 or first[html] == page
        out.append((page, len(data), sha256(data).hexdigest(), "response" if kept else "revisit", None if kept else first[html]))
    return sorted(out)


def test_each_payload_is_stored_once(spark):
    rows = [(n, f"http://a/{n}", LONG if n % 3 else f"{n} {LONG}") for n in range(9, 60)]
    rows += [(1, None, None), (2, "http://b/ c\r\nd", ""), (3, "u", "short"), (4, "u", "short"), (-5, "", LONG)]
    pages = spark.createDataFrame(rows, PAGES).withColumnRenamed("url", "_").selectExpr("*", "_ as url", "1 as nth", "'own' as archive").repartition(5)
    folder = new_folder(spark, "archives")
    found = warc.archive_pages(pages, folder)
    got = sorted((int(r.record_id[10:-1]), r.payload_bytes, r.payload_digest[7:], r.record_type, r.refers_to and int(r.refers_to[10:-1]))
                 for r in found.collect())
    assert got == resolved(rows)
    archives = spark.read.parquet(f"{folder}/deduplicated/index")
    payloads = {r.record_id: (r.url, r.payload.decode()) for r in warc.read_payloads(archives).collect()}
    assert payloads["<urn:page:-5>"] == ("", LONG) and payloads["<urn:page:1>"] == (None, "") and payloads["<urn:page:2>"][0] == "http://b/%20c%0D%0Ad"
    assert len(payloads) == sum(r[3] == "response" for r in got)


def test_archives_already_deduplicated_stay_the_same(spark):
    pages = spark.createDataFrame([(n, "u", LONG) for n in range(4)], PAGES)
    once = warc.deduplicate(warc.write_pages(pages, new_folder(spark, "a")), new_folder(spark, "b"))
    again = warc.deduplicate(once, new_folder(spark, "c"))
    figures = [sorted((r.record_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to or "") for r in warc.read_headers(a).collect())
               for a in (once, again)]
    assert figures[0] == figures[1] and [r[1] for r in figures[0]] == ["response", "revisit", "revisit", "revisit"]


def test_repeated_rows_and_empty_tables(spark):
    found = warc.archive_pages(spark.createDataFrame([(7, "u", LONG)] * 3, PAGES), new_folder(spark, "archives")).collect()
    assert sorted((r.record_type, r.refers_to or "") for r in found) == [("response", ""), ("revisit", "<urn:page:7>"), ("revisit", "<urn:page:7>")]
    assert warc.archive_pages(spark.createDataFrame([], PAGES), new_folder(spark, "archives")).count() == 0


def test_damaged_archives_are_reported(tmp_path):
    """The archive and its cut-off copy are made up for the test."""
    archives = warc.Archives(str(tmp_path))
    archives.add([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:page:1>")], b"payload")
    archives.close()
    whole = next(tmp_path.glob("*.warc.gz"))
    assert [block for _, block in warc.records(str(whole))] == [b"payload"]
    with gzip.open(tmp_path / "cut.warc.gz", "wb") as cut:
        cut.write(gzip.decompress(whole.read_bytes())[:-8])
    with pytest.raises(ValueError, match="cut off"):
        list(warc.records(str(tmp_path / "cut.warc.gz")))
    with pytest.raises(ValueError, match="does not match"):
        warc.header({"warc-type": "response", "warc-record-id": "x", "warc-payload-digest": "sha256:00"}, b"payload")


def test_job_over_a_table(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(tuple(r) for r in jobs.archive_pages(spark, root).collect()) == resolved(rows)
