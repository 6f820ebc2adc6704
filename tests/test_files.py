from datetime import datetime

from wordsift.plans import jobs
from wordsift.sources import files

# A made-up raw file: byte-order mark, all three line ends, an empty line,
# padding, two Latin-1 lines that are not UTF-8, and no final line end.
RAW = b"\xef\xbb\xbfone\r\ntwo\rthree\n\n pad \nni\xf1o\ncaf\xe9\nlast"
T0 = datetime(2024, 1, 1)


def frame(spark, bodies, source=1):
    rows = [(i + 1, source, f"/in/{i}.txt", b, T0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id bigint, source_id bigint, path string, body binary, "
                                       "received_at timestamp")


def sources(spark, enc):
    return spark.createDataFrame([(1, "list", enc)], "source_id bigint, label string, encoding string")


def test_text_reader_splits_every_line_end(spark):
    got = files.read_text_lines(frame(spark, [RAW])).orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, 9))
    assert [r.value for r in got if r.valid] == ["one", "two", "three", "", " pad ", "last"]
    assert [r.valid for r in got] == [True] * 5 + [False, False, True]


def test_latin1_source_decodes_every_line(spark):
    got = files.decoded_lines(frame(spark, [RAW]), sources(spark, "iso-8859-1")).orderBy("line_no").collect()
    assert [r.value for r in got][5:7] == ["niño", "café"]
    assert all(r.valid for r in got)


def test_utf8_source_marks_undecodable_lines(spark):
    got = files.decoded_lines(frame(spark, [RAW]), sources(spark, None)).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in got if not r.valid] == [(6, None), (7, None)]
    assert bytes(got[5].raw) == b"ni\xf1o"


def test_final_line_end_opens_no_line(spark):
    got = files.read_text_lines(frame(spark, [b"a\n", b"", b"\n", b"a\r\n\r\n", b"\xef\xbb\xbf"])).collect()
    per_file = {}
    for r in got:
        per_file.setdefault(r.file_id, []).append(r.value)
    assert per_file == {1: ["a"], 3: [""], 4: ["a", ""]}


def test_file_profile(spark):
    prof = {r.file_id: r for r in files.file_line_profile(
        frame(spark, [RAW, b"x\r\ny\n", b""]), sources(spark, "utf-8")).collect()}
    p = prof[1]
    assert (p.n_lines, p.n_empty, p.has_bom, p.final_newline) == (8, 1, True, False)
    assert (p.n_lf, p.n_crlf, p.n_cr, p.n_invalid) == (5, 1, 1, 2)
    q = prof[2]
    assert (q.n_lines, q.final_newline, q.n_lf, q.n_crlf, q.n_cr) == (2, True, 1, 1, 0)
    assert prof[3].n_lines == 0


def test_duplicate_files_point_to_first(spark):
    rows = [(1, 1, "/a", b"x", datetime(2024, 1, 2)), (2, 1, "/a", b"x", datetime(2024, 1, 1)),
            (3, 1, "/a", b"y", datetime(2024, 1, 3)), (4, 1, "/b", b"x", datetime(2024, 1, 3)),
            (5, 1, "/a", b"x", datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "file_id bigint, source_id bigint, path string, body binary, "
                                     "received_at timestamp")
    got = sorted(tuple(r) for r in files.duplicate_files(df).collect())
    assert got == [(1, 2, "/a"), (5, 2, "/a")]
    assert sorted(r.file_id for r in files.first_copies(df).collect()) == [2, 3, 4]


def test_plain_text_file(spark, tmp_path):
    from wordsift.sources import text
    path = tmp_path / "list.txt"
    path.write_bytes(RAW)
    utf8 = text.read_text(spark, str(path)).orderBy("line_id").collect()
    assert [len(r.value) for r in utf8][:5] == [3, 3, 5, 0, 5] and len(utf8) == 8
    assert utf8[0].value == "one" and utf8[4].value == " pad "
    latin1 = text.read_text(spark, str(path), "ISO-8859-1").orderBy("line_id").collect()
    assert [r.value for r in latin1][5:7] == ["niño", "café"]


def test_ingesting_again_adds_no_line_twice(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "ingested")
    first = sorted(map(str, jobs.ingest_files_to_lines(spark, root, folder).collect()))
    again = sorted(map(str, jobs.ingest_files_to_lines(spark, root, folder).collect()))
    assert first == again and len(set(first)) == len(first) > 0
