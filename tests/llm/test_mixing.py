from pyspark.sql import functions as F

from stockyard.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Shares by weight, with what exceeds a source's limit shared again among the others."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, capped, left = {}, set(), sum(sizes.values())
    while len(capped) < len(names):
        free = [n for n in names if n not in capped]
        target |= {n: left * weight[n] / sum(weight[f] for f in free) for n in free}
        over = [n for n in free if target[n] > repeats * sizes[n]]
        if not over:
            break
        for n in over:
            target[n] = repeats * sizes[n]
            capped.add(n)
            left -= target[n]
    return target


def test_targets_equal_plain_shares(spark):
    sizes = {"big": 50_000, "b": 90, "c": 4, "tiny": 1, "é": 700, "none": 0, None: 300}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    expected = plain_targets(sizes)
    assert all(abs(r.target - expected[r.source]) < 1e-3 for r in mixed) and len(mixed) == len(sizes)


def test_repeated_documents_follow_the_mix_and_texts_stay(spark, odd_docs):
    rows = [(i, f"word {i} " * (i % 9), f"s{i % 4}" if i % 3 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clash = docs.withColumns({name: F.lit("own") for name in ("_id", "_copies", "_source", "_threshold", "target", "_doc")})
    repeated = mixing.repeat_documents(clash)
    assert repeated.columns == clash.columns and repeated.filter("_copies = 'own'").count() == repeated.count()
    wanted = {r.doc_id: r.copies for r in mixing.mix_sources(docs).filter("copies > 0").collect()}
    assert dict(map(tuple, repeated.groupBy("doc_id").count().collect())) == wanted
    assert "Exchange hashpartitioning" not in repeated._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id for r in mixing.repeat_documents(odd_docs).collect()} <= {r.doc_id for r in odd_docs.collect()}
