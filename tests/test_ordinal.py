import pytest
from pyspark.sql import functions as F

from watchtower.operators import ordinal
from watchtower.operators.ordinal import first_later, running


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events of ten days: a busy key, a few small ones and a null one."""
    return spark.sql("""SELECT id AS ingest_offset, timestamp_seconds(id * 977 % 864000) AS ts, id % 7 AS v,
                        CASE WHEN id % 2 = 0 THEN 'busy' WHEN id % 31 > 0 THEN concat('k', id % 31) END AS k FROM range(3000)""")


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("backwards", [True, False])
def test_hot_keys_give_the_same_values(events, inclusive, backwards):
    aggs = {"total": ("sum", F.col("v")), "last_three": ("last", F.when(F.col("v") == 3, F.struct("ts", "v")))}
    found = [sorted(running(events, ["k"], aggs, inclusive=inclusive, backwards=backwards, hot_rows=hot).collect(), key=lambda r: r.ingest_offset)
             for hot in (0, 500, 10**9)]
    assert len(found[0]) == 3000
    assert found[0] == found[1] == found[2]


def test_ordinary_keys_need_no_totals(events):
    """Without a hot key, no event is sorted and reduced to the total of a time bucket."""
    pairs = first_later(events, ["k"], F.col("v") == 1, F.col("v") == 2)
    assert pairs.count() > 0
    pairs.collect()
    final = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Final Plan" in final and "SortAggregate" not in final


def test_ordinary_keys_are_not_shuffled_to_be_counted(spark, monkeypatch):
    """Only keys with a frequent hash are counted themselves; null is a key like any other."""
    written = []
    monkeypatch.setattr(ordinal, "written", lambda rows, name: written.append(name) or rows)
    rows = spark.range(3000).selectExpr("IF(id < 1000, NULL, IF(id < 1500, 'often', CAST(id AS string))) AS k", "1 AS v")
    assert ordinal.frequent_keys(rows, ["k", "v"], 1000, "n") is None and not written
    found = ordinal.frequent_keys(rows, ["k", "v"], 499, "n")
    assert {(r.k, r.v, r.n) for r in found.collect()} == {(None, 1, 1000), ("often", 1, 500)} and written
