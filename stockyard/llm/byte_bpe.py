"""Byte-level BPE encoding and decoding as queries over token positions."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens merged by one query, which bounds its memory.
WORDS_PER_QUERY = 20_000
#: Bytes from which a pre-token is merged on its own, by a heap of pairs.
LONG_WORD = 200
#: Tokens decoded by one query.
TOKENS_PER_QUERY = 500_000
#: Text that a worker splits before it merges the new pre-tokens.
SLICE_BYTES = 2 << 20
#: Entries of a worker's cache of encoded pre-tokens; a full cache starts anew.
CACHE_ENTRIES = 400_000

#: Rows of ``bytes`` are (pos, token), pos being word * 2^20 + place. Each
#: round joins neighbouring tokens with the merge table and contracts every
#: word's leftmost pair of lowest rank; words without a pair drop out.
MERGES = """
WITH RECURSIVE state(pos, token, round) AS (
    SELECT pos, token, 0 FROM bytes
    UNION ALL
    SELECT s.pos - (s.pos > best.at)::INT, CASE WHEN s.pos = best.at THEN best.rank ELSE s.token END, s.round + 1
    FROM state s JOIN (
        SELECT word, (word << 20) | (min(pair) & 1048575) AS at, (min(pair) >> 20)::INT AS rank FROM (
            SELECT a.pos >> 20 AS word, (m.rank::BIGINT << 20) | (a.pos & 1048575) AS pair
            FROM state a JOIN state b ON b.pos = a.pos + 1
            JOIN merges m ON m.parts = ((a.token::BIGINT << 20) | b.token))
        GROUP BY word) best ON best.word = s.pos >> 20
    WHERE s.pos <> best.at + 1)
SELECT state.pos, state.token
FROM state JOIN (SELECT pos >> 20 AS word, max(round) AS round FROM state GROUP BY word) last
    ON last.word = state.pos >> 20 AND last.round = state.round
"""

#: Token bytes are kept as text of one character per byte, which string_agg can join.
DECODE = """
SELECT tokens.sequence, string_agg(vocabulary.bytes, '' ORDER BY tokens.place)
FROM tokens JOIN vocabulary USING (token) GROUP BY tokens.sequence
"""


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class ByteBpe:
    """Encodes and decodes with one vocabulary in an in-memory database."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.cache: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [
            (ranks[token[:i]] << 20 | ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        parts, rank = (pa.array(column, pa.int64()) for column in zip(*merges))
        self._load("found", {"parts": parts, "rank": rank})
        self.db.execute("CREATE TABLE merges AS SELECT parts, rank::INT AS rank FROM found")
        self._load("known", {"token": pa.array(ranks.values(), pa.int32()), "bytes": [token.decode("latin-1") for token in ranks]})
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM known")

    def _load(self, name: str, columns: dict) -> None:
        self.db.register(name, pa.table(columns))

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        result = [self._merge_long(word) if len(word) >= LONG_WORD else np.empty(0, np.int32) for word in words]
        short = [i for i, word in enumerate(words) if len(word) < LONG_WORD]
        for start in range(0, len(short), WORDS_PER_QUERY):
            group = short[start : start + WORDS_PER_QUERY]
            sizes = np.fromiter((len(words[i]) for i in group), np.int64, len(group))
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            pos = (np.repeat(np.arange(len(group)), sizes) << 20) + place
            self._load("bytes", {"pos": pos, "token": self.bytes[np.frombuffer(b"".join(words[i] for i in group), np.uint8)]})
            found = self.db.sql(MERGES).to_arrow_table()
            pos, token = found.column(0).to_numpy(), found.column(1).to_numpy()
            order = np.argsort(pos, kind="stable")
            ends = np.searchsorted(pos[order] >> 20, np.arange(1, len(group)))
            for i, tokens in zip(group, np.split(token[order], ends)):
                result[i] = tokens
        return result

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one very long word. Rows of every round would grow with
        the square of its length; a heap finds the next pair in logarithmic time."""
        n, rank = len(word), self.ranks.get
        end, before, alive = list(range(1, n + 1)), list(range(-1, n)), [True] * n
        pairs = [(r, i) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            best, i = heapq.heappop(pairs)
            middle = end[i]
            # The pair may have changed since it was noted.
            if not alive[i] or middle >= n or rank(word[i : end[middle]]) != best:
                continue
            alive[middle], end[i] = False, end[middle]
            before[end[i]] = i
            for left in (before[i], i):
                if left >= 0 and end[left] < n and (r := rank(word[left : end[end[left]]])) is not None:
                    heapq.heappush(pairs, (r, left))
        return np.array([self.ranks[word[i : end[i]]] for i in range(n) if alive[i]], np.int32)

    def decode(self, sequences: Iterable[np.ndarray]) -> list[bytes]:
        """Bytes of each sequence of token ids: an ordered aggregation of the
        tokens' bytes, in slices of bounded size. Unknown ids stand for nothing."""
        sequences = list(sequences)
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        owner, tokens = np.repeat(np.arange(len(sequences)), sizes), np.concatenate([*sequences, []]).astype(np.int64)
        result = [b""] * len(sequences)
        for start in range(0, len(tokens), TOKENS_PER_QUERY):
            part = slice(start, start + TOKENS_PER_QUERY)
            self._load("tokens", {"sequence": owner[part], "place": np.arange(len(owner[part])), "token": tokens[part]})
            for at, text in self.db.sql(DECODE).fetchall():
                result[at] += text.encode("latin-1")
        return result

    def learn(self, words: Iterable[str]) -> None:
        """Puts the ids of each word into the cache."""
        missing = [word for word in words if word not in self.cache]
        if missing and len(self.cache) + len(missing) > CACHE_ENTRIES:
            self.cache.clear()
            missing = list(words)
        ranks = {word: self.ranks.get(word.encode()) for word in missing}
        self.cache.update((word, rank.to_bytes(4, "little")) for word, rank in ranks.items() if rank is not None)
        new = [word for word, rank in ranks.items() if rank is None]
        self.cache.update(zip(new, (ids.astype("<u4").tobytes() for ids in self.merge([word.encode() for word in new]))))


@lru_cache(maxsize=2)
def _worker(vocabulary: bytes) -> ByteBpe:
    """The database of this Python process, which outlives its tasks."""
    return ByteBpe(parse_ranks(vocabulary))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Adds ``ids`` and ``decoded`` to each row.

    ids: the text's tokens, as little-endian unsigned 32-bit integers in one
    binary value. decoded: the bytes that these ids stand for. Texts are split
    into pre-tokens, of which each worker merges those that it has not met
    before; nothing is shuffled. Special tokens do not exist here: their
    strings are ordinary text. Very long texts are encoded whole. Null and
    empty texts have no tokens; repeated rows each have theirs. Other columns
    are kept, apart from those named like a result.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    place = kept.index(text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker(shared.value)
        for batch in batches:
            for part in _slices(batch, place):
                texts = [bpe.split(value or "") for value in part.column(place).to_pylist()]
                bpe.learn(set().union(*texts))
                ids = [b"".join([bpe.cache[word] for word in words]) for words in texts]
                columns = [pa.array(column, pa.binary()) for column in (ids, bpe.decode(np.frombuffer(i, "<u4") for i in ids))]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*kept, "ids", "decoded"])

    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    added = [T.StructField(name, T.BinaryType()) for name in ("ids", "decoded")]
    return rows.mapInArrow(encoded, T.StructType([*rows.schema.fields, *added]))


def decode_ids(rows: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ids stand for.

    The ids are in the form that ``encode_texts`` gives. Ids outside the
    vocabulary stand for nothing; null ids give null. Other columns are kept,
    apart from one named ``decoded``."""
    with open(ranks_path, "rb") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    rows = rows.drop("decoded")
    names = rows.columns
    place = names.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker(shared.value)
        for batch in batches:
            for part in _slices(batch, place):
                ids = part.column(place).to_pylist()
                found = bpe.decode(np.frombuffer(i or b"", "<u4") for i in ids)
                column = pa.array([None if i is None else f for i, f in zip(ids, found)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*names, "decoded"])

    return rows.mapInArrow(decoded, T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))


def _slices(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about SLICE_BYTES of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def encode_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document. The
    ranks default to byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, ranks_path or default_ranks()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
