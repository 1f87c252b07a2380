"""Physical-plan checks: pruning, pushdown and single parsing."""

import contextlib
import io
import re

from stockyard.plans import refresh
from stockyard.plans.fundamentals import FundamentalsRefresh


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_stale_selection_reads_no_html(spark, small_dir):
    plan = plan_of(refresh.stale_stocks(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas and all("html" not in s for s in schemas)
    assert "EqualTo(index_id,1)" in plan


def test_refresh_parses_each_page_once(spark, small_dir):
    from stockyard.plans.fundamentals import analyzed_pages

    job = FundamentalsRefresh(spark, small_dir)
    assert "MapInArrow" in plan_of(analyzed_pages(job.current().filter("usable"), job.as_of))
    job.analyzed()
    later = [job.choice(), job.page_facts(), job.saved_pages(), job.facts(), job.pages()]
    for df in later:
        assert "MapInArrow" not in plan_of(df)
