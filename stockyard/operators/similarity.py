"""Near-duplicate company descriptions with banded MinHash.

Descriptions are compared as sets of 3-word shingles. Each text gets a
MinHash signature computed with native ``xxhash64`` (one seed per hash
function); the signature is cut into bands of ``rows_per_band`` values, and
two texts become candidates when any whole band agrees. A pair with Jaccard
similarity J is a candidate with probability 1 - (1 - J^r)^b, which is near 1
for near-copies and small for texts that merely share boilerplate. Each
candidate's Jaccard similarity is then computed exactly on the shingle sets.

Each text is sent to its bands together with its hashed shingles and the
stocks that carry it, so a band compares its texts where they meet and lists
the pairs of stocks right there. What is moved grows with the descriptions,
not with the pairs. A text copied many times is compared once per
``COPIES_AT_ONCE`` stocks, although the report lists every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import bind
from ..sources.store import materialize

SHINGLE_WORDS = 3
BANDS = 12
ROWS_PER_BAND = 8
#: Stocks with the same text that are kept in one row.
COPIES_AT_ONCE = 1000


def lower_words(text: Column) -> Column:
    """The lower-cased words of a text, split at white space."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")


def copy_groups(stocks: DataFrame) -> DataFrame:
    """Stocks whose description has the same words as another's: (stock_id,
    group_id, group_size, n_isins), one row each however often it was copied.

    Groups are counted on digests, combined map-side; descriptions without a
    word take no part."""
    words = lower_words(F.col("about"))
    keyed = stocks.filter(F.size(words) > 0).select(
        "stock_id", "isin_number", F.sha2(F.array_join(words, " "), 256).alias("_text")
    )
    groups = keyed.groupBy("_text").agg(
        F.min("stock_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"), F.count_distinct("isin_number").alias("n_isins")
    ).filter("group_size > 1")
    return keyed.join(groups, "_text").select("stock_id", "group_id", "group_size", "n_isins")


def word_shingles(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Distinct 3-word sequences of a lower-cased text split at white space;
    a text of fewer than 3 words is one shingle, itself.

    The word array is shifted and zipped with itself, so the work is linear
    in the length of the text."""
    if n != 3:
        raise ValueError("shingles are three words long")
    words = lower_words(text)
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    triples = F.zip_with(pairs, F.slice(words, 3, 1 << 30), lambda ab, c: F.concat(ab, F.lit(" "), c))
    grams = F.filter(triples, lambda g: g.isNotNull())
    return F.array_distinct(F.when(F.size(words) < n, F.array(F.array_join(words, " "))).otherwise(grams))


def band_buckets(shingles: Column, bands: int, rows_per_band: int) -> Column:
    """The bucket of each band of a text's MinHash signature: a hash of the
    ``rows_per_band`` smallest seeded hashes that belong to the band."""
    seeds = F.array(*[F.lit(i) for i in range(bands * rows_per_band)])
    minima = F.transform(seeds, lambda seed: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, seed))))
    return bind(minima, lambda m: F.array(*[
        F.xxhash64(*[m[b * rows_per_band + r] for r in range(rows_per_band)]) for b in range(bands)
    ]))


def described_texts(docs: DataFrame) -> DataFrame:
    """(text_key, part, text, ids): the stocks of each text, in parts of about
    ``COPIES_AT_ONCE``, so that no row grows with the copies of a text."""
    text = F.array_join(lower_words(F.col("about")), " ")
    keyed = docs.select("stock_id", text.alias("text")).withColumn("text_key", F.sha2("text", 256))
    copied = keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > COPIES_AT_ONCE)
    part = F.pmod(F.xxhash64("stock_id"), F.ceil(F.col("n") / COPIES_AT_ONCE))
    parted = keyed.join(copied, "text_key", "left").withColumn("part", F.coalesce(part, F.lit(0)))
    # Hashing takes far longer than its few bytes suggest, so it keeps all partitions.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parted.repartition(tasks, "text_key", "part").groupBy("text_key", "part").agg(F.first("text").alias("text"), F.collect_list("stock_id").alias("ids"))


def near_duplicates(docs: DataFrame, min_similarity: float = 0.7, bands: int = BANDS,
                    rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs (stock_a < stock_b) of (stock_id, about) rows whose shingle sets
    have Jaccard similarity of at least ``min_similarity``, with that similarity."""
    shingled = described_texts(docs).withColumn("shingles", word_shingles(F.col("text")))
    texts = materialize(shingled.select(
        F.struct("text_key", "part").alias("key"), "ids",
        F.transform("shingles", lambda s: F.xxhash64(s)).alias("hashes"),
        band_buckets(F.col("shingles"), bands, rows_per_band).alias("buckets"),
    ), "described-texts")
    banded = texts.select("*", F.posexplode("buckets").alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    met = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                 & (F.col("a.key") <= F.col("b.key")))
    # Texts that meet in several bands are compared in the first of them only.
    agree = F.zip_with("a.buckets", "b.buckets", lambda x, y: x == y)
    shared = F.size(F.array_intersect("a.hashes", "b.hashes"))
    scored = met.filter(F.array_position(agree, True) == F.col("a.band") + 1).select(
        F.col("a.ids").alias("ids_a"), F.col("b.ids").alias("ids_b"), (F.col("a.key") == F.col("b.key")).alias("same"),
        (shared / (F.size("a.hashes") + F.size("b.hashes") - shared)).alias("j"),
    ).filter(F.col("j") >= min_similarity)
    pairs = scored.select("ids_b", "same", "j", F.explode("ids_a").alias("ia")).select(
        "ia", "same", "j", F.explode("ids_b").alias("ib")
    ).filter(~F.col("same") | (F.col("ia") < F.col("ib")))
    return pairs.select(
        F.least("ia", "ib").alias("stock_a"), F.greatest("ia", "ib").alias("stock_b"), F.col("j").alias("est_similarity")
    )
