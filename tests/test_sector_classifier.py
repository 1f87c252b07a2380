"""The sector classifier on stocks that it wasn't fitted on."""

from stockyard.plans import companies
from stockyard.sources.tables import Tables


def test_held_out_stocks_get_their_sector(spark, small_dir):
    stocks = Tables(spark, small_dir).stock_master.select("stock_id", "sector")
    rows = companies.sector_classifier(spark, small_dir).join(stocks, "stock_id").collect()
    held = [r for r in rows if r.held_out]
    assert held and all(r.stock_id % 5 == 0 for r in held)
    assert sum(r.predicted_sector == r.sector for r in held) >= 0.45 * len(held)
    waiting = [r for r in rows if not r.held_out]
    assert waiting and all(r.sector is None and 0 <= r.confidence <= 1 for r in waiting)
    assert {r.predicted_sector for r in rows} <= {r.sector for r in stocks.collect()}
