"""The collectors' CSV files, written by Python's csv module, come back character for character."""

import csv
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tickerlens.plans import imports
from tickerlens.sources import collector_csv

# Values made up to trip a CSV reader.
ODD = ["plain", " blanks ", "\ttab\t", "a\nb", "a\r\nb", "a\rb", "\n", "\r", "\r\n\r\n", "\\", "ends with \\", '\\"', '"', '""', 'say "hi", ok', ",",
       "null", "NA", "NaN", "-", "é 😀", "x y\u0085z", "\\n", "#", "'", "x\x00y", "98,092,900", "long " * 20000, ""]


def write_file(path, header, rows):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows([header, *rows])


def test_price_cells_stay_as_written(spark, tmp_path):
    rows = [tuple(ODD[(i + k) % len(ODD)] for k in range(9)) for i in range(len(ODD))] + [("",) * 9] * 2
    write_file(tmp_path / "in" / "a.csv", collector_csv.PRICE_FILE, rows[:20])
    write_file(tmp_path / "in" / "b.csv", collector_csv.PRICE_FILE, rows[20:])
    got = imports.import_prices(spark, f"{tmp_path}/in", f"{tmp_path}/bars")
    assert got.columns == ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker", "company_name"]
    assert Counter(map(tuple, got.collect())) == Counter(tuple(v or None for v in r) for r in rows)


def test_posts_of_both_collectors(spark, tmp_path):
    write_file(tmp_path / "f" / "a.csv", collector_csv.FORUM_FILE, [("2024-03-01", "10:00:00", "Main", t, t) for t in ODD] + [("", "", "", "", "")])
    write_file(tmp_path / "m" / "a.csv", collector_csv.MICROBLOG_FILE, [(t, "2024-03-01T23:59:00.000+05:00") for t in ODD] + [("x", ""), ("x", "soon")])
    got = imports.import_posts(spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/posts").collect()
    want = [("reddit", "2024-03-01", t, t) for t in ODD] + [("reddit", None, "", "")]
    want += [("twitter", "2024-03-01", None, t) for t in ODD] + [("twitter", None, None, "x")] * 2
    assert Counter((r.source, r.date and r.date.isoformat(), r.title, r.content) for r in got) == Counter(want)


def test_written_files_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(t, str(i)) for i, t in enumerate(ODD)], "content string, date string").repartition(3)
    collector_csv.write_records(rows, f"{tmp_path}/out")
    got = collector_csv.read_records(spark, f"{tmp_path}/out", collector_csv.MICROBLOG_FILE)
    assert {(r.content or "", r.date) for r in got.collect()} == {(t, str(i)) for i, t in enumerate(ODD)}


def test_missing_or_other_files_are_errors(spark, tmp_path):
    with pytest.raises(AnalysisException):
        imports.import_prices(spark, f"{tmp_path}/none", f"{tmp_path}/bars")
    write_file(tmp_path / "m" / "a.csv", collector_csv.MICROBLOG_FILE, [("x", "y")])
    with pytest.raises(AnalysisException):
        imports.import_posts(spark, f"{tmp_path}/none", f"{tmp_path}/m", f"{tmp_path}/posts")
    assert not (tmp_path / "posts").exists()
    with pytest.raises(Exception, match="header"):
        collector_csv.forum_posts(spark, f"{tmp_path}/m").collect()
