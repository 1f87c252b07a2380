import pytest

from stockyard.operators.prefilter import likely_members
from stockyard.operators.responses import current_responses
from stockyard.sources.tables import SCHEMAS


def test_members_stay_and_few_others_do(spark):
    rows = spark.range(200_000).selectExpr("id AS a", "cast(id % 7 AS string) AS b", "id AS payload")
    keys = rows.filter("a % 100 = 3").select("a", "b")
    found = likely_members(rows, keys, ["a", "b"])
    assert found.columns == rows.columns
    assert found.join(keys, ["a", "b"], "left_semi").count() == 2000
    assert 2000 < found.count() < 2000 + 198_000 / 30
    assert likely_members(rows, keys.limit(0), ["a", "b"]).count() == 0


def exchanges(plan: str) -> list[str]:
    """The part of a printed plan below each shuffle."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found.append("\n".join(lines[i + 1 : end]))
    return found


@pytest.mark.parametrize("some", [False, True])
def test_page_texts_move_only_after_old_responses_are_dropped(spark, some):
    """With joins by broadcast off, what is shuffled with page texts went through the filter."""
    log = spark.createDataFrame([], SCHEMAS["fetch_responses"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = current_responses(log, only=spark.range(3).toDF("stock_id") if some else None)
        moved = [part for part in exchanges(current._jdf.queryExecution().executedPlan().toString()) if "html" in part]
        assert moved and all("getbit" in part for part in moved)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
