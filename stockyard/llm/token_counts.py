"""Token counts of documents without moving their pre-tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of a worker's cache of pre-token lengths; a full cache starts anew.
CACHE_ENTRIES = 500_000


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the pre-tokens that are frequent enough to have a
    vocabulary entry. The vocabulary's size bounds the table."""
    words = [word for word in (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))) if word and "�" not in word]
    whole = regex.compile(SPLIT).fullmatch
    words = [word for word in dict.fromkeys(words) if whole(word)]
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


class Lengths(dict):
    """Token counts by pre-token: the frequent table, and what this worker had to encode."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_ENTRIES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        found = self[word] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return found


@lru_cache(maxsize=2)
def _lengths(definition: str) -> Lengths:
    """The cache of this Python process, which outlives its tasks."""
    return Lengths(Tokenizer.from_str(definition), {})


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Adds ``n_tokens``, the length of the text under a byte-level BPE
    tokenizer file (``tokenizers`` JSON), to each row.

    A text's tokens are those of its pre-tokens, so their lengths are looked
    up and summed where the text is: first in a broadcast table of frequent
    pre-tokens, then in the Python worker's own cache. Only pre-tokens that
    are in neither are encoded, and nothing is shuffled. Texts that hold a
    special token's string are encoded whole, since such strings count as one
    token. Nulls have 0 tokens. Other columns are kept.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(Tokenizer.from_str(definition))))
    kept = [c for c in docs.columns if c != "n_tokens"]
    place = kept.index(text_col)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        lengths = _lengths(definition)
        if not lengths.frequent:
            lengths.frequent = frequent
            lengths.update(frequent)
        split = regex.compile(SPLIT).findall
        for batch in batches:
            totals = []
            for value in batch.column(place):
                text = value.as_py() or ""
                if any(token in text for token in lengths.special):
                    totals.append(len(lengths.tokenizer.encode(text, add_special_tokens=False).ids))
                else:
                    totals.append(sum(map(lengths.__getitem__, split(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())], [*kept, "n_tokens"])

    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    return rows.mapInArrow(counted, T.StructType([*rows.schema.fields, T.StructField("n_tokens", T.LongType())]))


def count_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document. The
    tokenizer defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
