"""Synthetic corpus builders and reference implementations for testing the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_dataset_path
from tillhouse.llm.text import WORD_PATTERN
from tillhouse.session import create_report_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "12 34 -- !!",
    "  leading and trailing  \n\n",
    "İstanbul STRASSE ǅ ß Σίσυφος ΟΔΟΣ",
    "日本語のテキスト、空白なし。👩‍👩‍👧 é",
    "no break em line\x85next\x1cfile\x00nul﻿",
    "it's I'LL we've 'd '' <|endoftext|> a<|endoftext|>b <|endof",
)

# Column names the operators use internally, plus a few that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "_aside_0",
    "_salt",
    "a.b",
    "bands",
    "copies",
    "digest",
    "doc",
    "id",
    "item",
    "keeper",
    "place",
    "result",
    "row",
    "spans",
    "table",
    "terms",
    "tokens",
    "unit",
    "with `ticks`",
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def prose(
    seed: int | str, length: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a single line of random words. Texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(length)
    )


def replace_words(text: str, *positions: int, prefix: str = "changed") -> str:
    """Return the text with the words at `positions` replaced."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts)).repartition(partitions)


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_report_df(spark, rows, schema)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ],
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMN_NAMES} == {
        "mine"
    }


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def read_sample_table(table_name: str, scale_factor: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        f"{get_dataset_path(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def read_sample_texts(scale_factor: str = "sf0.001") -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_sample_table("documents", scale_factor)
    }


def write_corpus(
    output_dir: Path, docs: Sequence[Mapping] = (), labels: Sequence[Mapping] = ()
) -> str:
    """Write a corpus directory with the given rows and an empty embeddings table. Missing fields default to null."""
    tables = {
        "documents": pa.Table.from_pylist(list(docs), DOCUMENT_SCHEMA),
        "labels": pa.Table.from_pylist(
            list(labels), pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
        ),
        "embeddings": pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ).empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def shingle_bag(text: str | None, length: int = 5) -> Counter:
    words = words_of((text or "").lower())
    return Counter(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return (
        intersection / (left.total() + right.total() - intersection)
        if intersection
        else 0.0
    )


def brute_force_components(
    nodes: Mapping[Hashable, object], has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    components = {key: key for key in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] != components[right] and has_edge(
            nodes[left], nodes[right]
        ):
            new_label, old_label = sorted([components[left], components[right]])
            components = {
                key: new_label if label == old_label else label
                for key, label in components.items()
            }
    return components
