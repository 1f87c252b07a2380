from pyspark.sql import functions as F

from stockyard.operators import components, identity


def found(spark, links, kind="a long, b long"):
    return {tuple(r) for r in components.connected_components(spark.createDataFrame(links, kind)).collect()}


def test_small_graphs(spark):
    assert found(spark, []) == set()
    assert found(spark, [(1, 1), (None, 2), (3, None)]) == set()
    assert found(spark, [(5, 2), (2, 5), (5, 9), (7, 8)]) == {(5, 2), (9, 2), (8, 7)}


def test_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    write = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: rounds.append(name) or write(df, name))
    chain = [(i, i + 1) for i in range(1000)]
    assert found(spark, chain) == {(i, 0) for i in range(1, 1001)}
    assert len(rounds) <= 14


def test_stocks_of_one_key_form_a_cluster(spark):
    nodes = spark.range(1, 8).select(F.col("id").alias("stock_id"))
    keys = spark.createDataFrame([(3, "a"), (2, "a"), (2, "b"), (6, "b"), (5, "c")], "stock_id long, key string")
    got = {r.stock_id: (r.cluster_id, r.cluster_size) for r in identity.company_clusters(nodes, keys).collect()}
    assert got == {1: (1, 1), 2: (2, 3), 3: (2, 3), 6: (2, 3), 4: (4, 1), 5: (5, 1), 7: (7, 1)}
