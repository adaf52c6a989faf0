"""Byte-level BPE implemented in SQL, using an in-memory DuckDB database in each Spark task.

Encoding uses one row per token of each distinct word. A recursive query joins these rows to the merge table
and merges each word's leftmost lowest-rank pair until no merges remain. Decoding joins token IDs to their
bytes and concatenates them with an ordered aggregate.

Token IDs are packed into a binary column as little-endian uint32 values; `unpack_ids` converts them to an array.
"""

import base64
import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.llm.arrays import Lists
from tillhouse.llm.columns import quoted_col, sanitize_text, with_struct_fields
from tillhouse.llm.tasks import (
    ChunkFunction,
    chunked_arrow_udf,
    iter_chunk_slices,
    chunked_arrow_udf_with_setup,
    record,
)

# Standard byte-level pre-tokenization: contractions, letters, digits, other symbols and whitespace. Letter matching
# depends on the Unicode version of `regex`, so older releases may split recently added characters differently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Applying one merge per step is quadratic in word length, so longer words use a heap-based merge instead.
MAX_SQL_WORD_LENGTH = 64
REMEMBERED_WORDS = 400_000
TEXT_BYTES_PER_QUERY = 1 << 21
IDS_PER_QUERY = 1 << 18

# Each row holds a token spanning bytes `start` to `stop`, plus the next token. Merging a pair drops its left row,
# replaces its right row with the merged token, and sets that as the preceding row's next token.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_stop, next_token, is_final) AS (
    SELECT word, start, start + 1, token, start + 2, next_token, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN own.stop = best.stop THEN best.start ELSE own.start END,
           own.stop,
           CASE WHEN own.stop = best.stop THEN best.merged ELSE own.token END,
           CASE WHEN own.stop = best.start THEN best.stop ELSE own.next_stop END,
           CASE WHEN own.stop = best.start THEN best.merged ELSE own.next_token END,
           best.merged IS NULL
    FROM tokens own
    LEFT JOIN (
        SELECT word,
               min(rank) AS merged,
               arg_min(start, (rank::BIGINT << 32) + start) AS start,
               arg_min(next_stop, (rank::BIGINT << 32) + start) AS stop
        FROM tokens JOIN merges USING (token, next_token)
        GROUP BY word
    ) best USING (word)
    WHERE NOT own.is_final AND own.start IS DISTINCT FROM best.start
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT text_no, count(piece) = count(*) AS is_known, unhex(string_agg(piece, '' ORDER BY place))
FROM ids LEFT JOIN pieces USING (token)
GROUP BY text_no
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token ID), plus the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def merges(self) -> pa.Table:
        """Build the merge table of all token pairs that concatenate to another token."""
        ranks = self.ranks
        merge_rules = [
            (ranks[piece[:split_at]], ranks[piece[split_at:]], rank)
            for piece, rank in ranks.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ranks and piece[split_at:] in ranks
        ]
        return pa.table(
            list(np.array(merge_rules, np.int32).reshape(-1, 3).T.copy()),
            ["token", "next_token", "rank"],
        )


def read_vocabulary(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file with one Base64-encoded token and its rank per line. Executors don't need the file."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(piece): int(rank) for piece, _, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise InvalidOptionError(
            f"{path} lacks a token for some bytes, so it can't encode every text."
        )
    return Vocabulary(ranks, pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize the full text, adding `packed_ids` and the token count `n_tokens`. Special tokens aren't recognized.

    Preserves all rows and requires no shuffle. Null or empty text produces no token IDs.
    """
    merges = vocabulary.merges()
    encode_udf = chunked_arrow_udf_with_setup(
        lambda: _Encoder(vocabulary, merges), "binary", max_bytes=TEXT_BYTES_PER_QUERY
    )
    encoded = docs.withColumn("packed_ids", encode_udf(sanitize_text(text)))
    return encoded.withColumn("n_tokens", F.expr("length(packed_ids) DIV 4"))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, packed_ids: str = "packed_ids"
) -> DataFrame:
    """Decode token IDs into a binary `decoded` column. Cast it to string to recover the original text.

    Preserves all rows. Null or empty input decodes to empty bytes. An unknown or truncated ID makes the result null.
    """
    ids = F.coalesce(quoted_col(packed_ids), F.lit(b""))
    unknown_id = F.lit(b"\xff" * 4)
    aligned_ids = F.when(F.length(ids) % 4 == 0, ids).otherwise(unknown_id)
    decode_udf = chunked_arrow_udf_with_setup(
        lambda: _Decoder(vocabulary), "binary", max_bytes=4 * IDS_PER_QUERY
    )
    return docs.withColumn("decoded", decode_udf(aligned_ids))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode`, using one Python worker per task instead of two."""
    merges = vocabulary.merges()

    def setup() -> ChunkFunction:
        encoder = _Encoder(vocabulary, merges)
        decoder = _Decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            packed = encoder(texts)
            n_tokens = Lists.from_bytes(packed, np.uint32).sizes
            return record(packed_ids=packed, n_tokens=n_tokens, decoded=decoder(packed))

        return encode_and_decode

    round_trip_udf = chunked_arrow_udf_with_setup(
        setup,
        "packed_ids binary, n_tokens bigint, decoded binary",
        max_bytes=TEXT_BYTES_PER_QUERY,
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text(text)))


def unpack_ids(packed_ids: Column | str) -> Column:
    """Convert the packed token IDs from `encode` to an integer array."""
    return chunked_arrow_udf(
        lambda packed: Lists.from_bytes(packed, np.int32).to_arrow(), "array<int>"
    )(packed_ids)


def _connect_duckdb(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load `tables` into a private in-memory database that uses the task's single core and never spills to disk."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in tables.items():
        connection.from_arrow(table).create(name)
    return connection


class _Encoder:
    """Encodes the chunks of one partition, keeping a bounded cache of encoded words across chunks."""

    def __init__(self, vocabulary: Vocabulary, merges: pa.Table):
        self.ranks = vocabulary.ranks
        self.split = regex.compile(vocabulary.pattern).findall
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.database = _connect_duckdb(merges=merges)
        self.packed: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        words_per_text = [self.split(text) for text in texts.to_pylist()]
        self._learn(list(set().union(*words_per_text).difference(self.packed)))
        encoded = pa.array(
            [b"".join(map(self.packed.__getitem__, words)) for words in words_per_text],
            pa.binary(),
        )
        # Evict the newest entries first, since words first seen late are the least likely to be frequent.
        while len(self.packed) > REMEMBERED_WORDS:
            self.packed.popitem()
        return encoded

    def _learn(self, words: Sequence[str]) -> None:
        sql_words = []
        for word in words:
            piece = word.encode()
            if piece in self.ranks:
                self.packed[word] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > MAX_SQL_WORD_LENGTH:
                self.packed[word] = np.array(
                    _bpe_merge_long_word(piece, self.ranks), "<u4"
                ).tobytes()
            else:
                sql_words.append(word)
        word_array = pa.array(sql_words, pa.string())
        for chunk_slice in iter_chunk_slices(word_array, max_rows=len(word_array)):
            self.packed.update(
                zip(
                    sql_words[chunk_slice],
                    self._contract(word_array[chunk_slice]).to_bytes().to_pylist(),
                )
            )

    def _contract(self, words: pa.Array) -> Lists:
        word_bytes = Lists.from_bytes(words)
        starts = Lists.ranges(0, word_bytes.sizes).values.astype(np.int32)
        tokens = self.byte_ids[word_bytes.values]
        next_tokens = pa.array(np.roll(tokens, -1), mask=np.roll(starts, -1) == 0)
        columns = {
            "word": word_bytes.rows().astype(np.int32),
            "start": starts,
            "token": tokens,
            "next_token": next_tokens,
        }
        self.database.register("word_bytes", pa.table(columns))
        merged = self.database.execute(BPE_MERGE_SQL).fetchnumpy()
        return Lists.of_sizes(
            merged["token"].astype("<u4"),
            np.bincount(merged["word"], minlength=len(words)),
        )


class _Decoder:
    """Decodes the chunks of one partition. Very long token sequences are split across multiple queries."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = pa.array(vocabulary.ranks.values(), pa.uint32())
        self.database = _connect_duckdb(
            pieces=pa.table(
                {"token": tokens, "piece": list(map(bytes.hex, vocabulary.ranks))}
            )
        )

    def __call__(self, packed: pa.Array) -> pa.Array:
        ids = Lists.from_bytes(packed, np.uint32)
        positions = np.arange(len(ids.values), dtype=np.int32)
        token_table = pa.table(
            {
                "text_no": ids.rows().astype(np.int32),
                "place": positions,
                "token": ids.values,
            }
        )
        parts_per_text = [[] for _ in range(len(ids))]
        for start in range(0, len(token_table), IDS_PER_QUERY):
            self.database.register("ids", token_table.slice(start, IDS_PER_QUERY))
            for text_index, is_known, part in self.database.execute(
                DECODE_TOKENS_SQL
            ).fetchall():
                parts_per_text[text_index].append(part if is_known else None)
        return pa.array(
            [None if None in parts else b"".join(parts) for parts in parts_per_text],
            pa.binary(),
        )


def _bpe_merge_long_word(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as `BPE_MERGE_SQL`, using a heap of candidate pairs ordered by rank and position."""
    stop_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap = []

    def push_pair(boundary: int) -> None:
        if (
            0 < boundary < len(piece)
            and (pair := piece[start_by_stop[boundary] : stop_by_start[boundary]])
            in ranks
        ):
            heapq.heappush(
                heap,
                (
                    ranks[pair],
                    start_by_stop[boundary],
                    boundary,
                    stop_by_start[boundary],
                ),
            )

    for boundary in range(len(piece)):
        push_pair(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if (stop_by_start.get(start), stop_by_start.get(boundary)) == (boundary, stop):
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[piece[start:stop]] for start, stop in stop_by_start.items()]
