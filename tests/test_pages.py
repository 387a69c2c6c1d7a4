"""Stored pages to rows, on pages made up for these tests."""

from tickerlens.sources.pages import history_rows

HISTORY = """<h1>Voltaro Inc. (VLTR)</h1><table class="summary"><tr><td>decoy</td></tr></table>
<table class="table yf-1x"><tr><th>Date</th><th>Open</th></tr>
<tr><td>Jan 3, 2024</td><td><b>1,020.00</b></td><td></td><td>-</td><td>4</td><td>5</td><td>6</td></tr>
<tr><td>Jan 2, 2024</td><td>0.25 Dividend</td></tr></table>"""


def test_history_cells_keep_empty_text_apart_from_missing_cells(spark):
    pages = spark.createDataFrame(
        [(1, "history", "VLTR", "2024-01-04", HISTORY), (2, "history", "VLTR", "2024-01-04", "<p>consent</p>")],
        "page_id long, kind string, ticker string, fetched_at string, html string")
    rows = history_rows(pages).orderBy("row_pos").collect()
    assert [(r.date, r.open, r.high, r.low, r.volume) for r in rows] == [
        ("Jan 3, 2024", "1,020.00", "", "-", "6"), ("Jan 2, 2024", "0.25 Dividend", None, None, None)]
