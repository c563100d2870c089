"""CSV dirt: quoting, CRLF, byte-order marks, column order, extra and missing columns, bad values."""


from trendscope.sources import csv_files
from trendscope.sources.csv_files import csv_file_inventory, parse_snapshot_csv, parse_snapshot_lines, rejected_files
from trendscope.sources.folders import read_csv_lines

HEADER = "video_id,trending_date,title,channel_title,category_id,tags,views,likes,dislikes,description"


def files(spark, items):
    return spark.createDataFrame(items, "file_name string, content string")


def test_quoting_crlf_and_bom(spark):
    # Made-up file: a quoted field with a comma, doubled quotes and a line break; CRLF endings; a BOM.
    content = "\ufeff" + HEADER + "\r\n" + 'a,18.05.01,"Hi, ""you""",ch,10,"x|""y""",n/a,5,1,"one\r\ntwo"\r\n'
    rows = parse_snapshot_csv(files(spark, [("USvideos.csv", content)])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.dataset, r.video_id, r.title, r.tags, r.views, r.likes, r.description) == (
        "USvideos", "a", 'Hi, "you"', 'x|"y"', None, 5, "one\r\ntwo"
    )
    assert r.trending_date.isoformat() == "2018-01-05"


def test_binding_by_name_and_file_selection(spark):
    cols = HEADER.split(",")
    reversed_header = ",".join(reversed(cols)) + ",channel_id"
    rev_values = ",".join(reversed(["b", "18.06.01", "B", "ch", "24", "t", "7", "1", "0", "d"])) + ",extra"
    lacking = ",".join(c for c in cols if c != "tags")
    items = [
        ("GBvideos.csv", reversed_header + "\n" + rev_values + "\n"),
        ("FRvideos.csv", lacking + "\nc,18.07.01,C,ch,1,5,1,1,d\n"),
        ("RUvideos.CSV", HEADER + "\nd,18.08.01,D,ch,1,t,5,1,1,d\n"),
        ("notes.txt", "not a file of snapshots"),
    ]
    rows = parse_snapshot_csv(files(spark, items)).collect()
    assert [(r.dataset, r.video_id, r.title, r.category_id, r.views, r.description) for r in rows] == [
        ("GBvideos", "b", "B", 24, 7, "d")
    ]
    inv = {r.file_name: r for r in csv_file_inventory(files(spark, items)).collect()}
    assert inv["FRvideos.csv"].missing == ["tags"] and inv["FRvideos.csv"].records == 1
    assert inv["GBvideos.csv"].missing == [] and inv["GBvideos.csv"].header[-1] == "channel_id"
    assert not inv["RUvideos.CSV"].is_snapshot_csv and inv["RUvideos.CSV"].header is None
    assert inv["notes.txt"].dataset is None


def test_records_across_blocks_and_bare_carriage_returns(spark, monkeypatch, tmp_path):
    # Made-up rows: descriptions of many lines with commas and doubled quotes, so that blocks begin within quotes.
    texts = ["", "a\rb", 'one, "two"\n\n\r\nthree' * 3, "\n" * 9, "\x01,\x01\x02", "x\n" * 30 + '"', "last"]
    expected = [(f"v{i}", texts[i % len(texts)] or None) for i in range(60)]
    lines = [f'{v},18.05.01,t,ch,1,t,5,1,1,' + (f'"{d.replace(chr(34), chr(34) * 2)}"' if d and set(d) & set(',"\n') else d or "") for v, d in expected]
    content = HEADER + "\n" + "\r\n".join(lines[:30]) + "\n\n\r\n" + "\n".join(lines[30:])

    def found(rows):
        return [(r.video_id, r.description) for r in rows.orderBy("record").collect()]

    for size in (1, 3, 10_000):
        monkeypatch.setattr(csv_files, "BLOCK_LINES", size)
        table = files(spark, [("USvideos.csv", content)])
        assert found(parse_snapshot_csv(table)) == expected
        assert csv_file_inventory(table).first().records == 60
    (tmp_path / "USvideos.csv").write_text(content, newline="")
    (tmp_path / "FRvideos.csv").write_text("video_id,title\na,b\n")
    (tmp_path / "notes.txt").write_text(HEADER + "\n" + lines[0])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0b")
    try:
        read = read_csv_lines(spark, str(tmp_path))
        assert read.where("file_name = 'USvideos.csv'").select("block").distinct().count() > 3
        assert found(parse_snapshot_lines(read)) == expected
        assert [(r.file_name, r.missing[0]) for r in rejected_files(read).collect()] == [("FRvideos.csv", "trending_date")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
