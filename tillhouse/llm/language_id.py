"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram vector binds its three letter vectors by rotating
each by its position and multiplying them. A text's profile is the sum (bundle) of its trigram vectors, and a
language's prototype is the sum of its texts' profiles. Unrelated vectors are nearly orthogonal, so the cosine
similarity between a profile and a prototype approximates their trigram overlap without a trigram table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.llm.arrays import Lists, hash_integers
from tillhouse.llm.columns import (
    quoted_col,
    restore_columns,
    set_aside,
    sanitize_text,
    with_struct_fields,
)
from tillhouse.llm.tasks import chunked_arrow_udf, iter_chunk_slices, record
from tillhouse.llm.text import encode_characters

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000
TEXTS_PER_CHUNK = 256
TRIGRAMS_PER_PRODUCT = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Language prototype vectors, with one row of `prototypes` per entry in the sorted `languages`."""

    languages: Sequence[str]
    prototypes: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.prototypes.shape[1]

    @property
    def chance_score(self) -> float:
        """The noise threshold (four standard deviations) for a text that shares no trigrams with any language."""
        return 4 / self.dimensions**0.5


def train_language_profiles(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    dimensions: int = DIMENSIONS,
) -> LanguageProfiles:
    """Train one prototype per language by summing the profiles of its full texts.

    Rows with a null language or no letters are ignored; duplicate rows are counted separately. Each task
    pre-aggregates its rows, so only one vector per task and language is shuffled, regardless of language skew.
    """
    if dimensions < 256 or dimensions % 64:
        raise InvalidOptionError(
            "dimensions must be a multiple of 64, and at least 256."
        )

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                labels = batch["language"][chunk_slice].dictionary_encode()
                profile_sums = _sum_profiles_by_group(
                    batch["text"][chunk_slice], labels.indices.to_numpy(), dimensions
                )
                for label, profile_sum in zip(
                    labels.dictionary.to_pylist(), profile_sums
                ):
                    totals[label] = totals.get(label, 0) + profile_sum.astype(np.int64)
        for label, total in totals.items():
            yield pa.record_batch(
                {
                    "language": [label] * dimensions,
                    "place": np.arange(dimensions),
                    "sum": total,
                }
            )

    labelled = docs.select(
        quoted_col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    labelled = labelled.where("language IS NOT NULL")
    if labelled.select("language").distinct().count() > MAX_LANGUAGES:
        raise InvalidOptionError(
            f"Column {language} has over {MAX_LANGUAGES} values, so it can hardly name languages."
        )
    partial_sums = labelled.mapInArrow(
        sum_by_language, "language string, place bigint, sum bigint"
    )
    prototype_table = (
        partial_sums.groupBy("language", "place")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
    )
    prototype_table = prototype_table.sort_by(
        [("language", "ascending"), ("place", "ascending")]
    )
    prototypes = prototype_table["sum"].to_numpy().reshape(-1, dimensions)
    has_letters = prototypes.any(axis=1)
    languages = prototype_table["language"].to_numpy()[::dimensions]
    return LanguageProfiles(languages[has_letters].tolist(), prototypes[has_letters])


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language whose prototype is nearest to the full text, and its cosine similarity `score`.

    Preserves all rows and requires no shuffle. Ties go to the language that sorts first, and negative scores are
    clipped to 0. The result is `und` with score 0 if the text is null or has no letters, or if `profiles` is empty.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    unit_prototypes = profiles.prototypes / np.linalg.norm(
        profiles.prototypes, axis=1, keepdims=True
    )
    dimensions = profiles.dimensions

    def predict_language(texts: pa.Array) -> pa.Array:
        text_profiles = _sum_profiles_by_group(texts, np.arange(len(texts)), dimensions)
        norms = np.linalg.norm(text_profiles, axis=1)
        # The last column is a sentinel for `und`, which scores highest only when the text has no trigrams.
        cosines = np.c_[
            text_profiles @ unit_prototypes.T / np.maximum(norms, 1)[:, None],
            np.where(norms, -2, 2),
        ]
        best_indices = cosines.argmax(axis=1)
        return record(
            lang_pred=labels.take(best_indices),
            score=cosines[:, :-1].max(axis=1, initial=0).clip(0, 1),
        )

    predict_udf = chunked_arrow_udf(
        predict_language, "lang_pred string, score double", max_rows=TEXTS_PER_CHUNK
    )
    return with_struct_fields(docs, predict_udf(sanitize_text(text)))


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    min_score: float | None = None,
) -> DataFrame:
    """Keep rows whose language is identified with at least `min_score` (default: `profiles.chance_score`).

    If `profiles` has no languages to score against, all rows are kept.
    """
    if not profiles.languages:
        return docs
    predictions = identify_language(set_aside(docs, text=quoted_col(text)), profiles)
    meets_threshold = F.col("score") >= (
        profiles.chance_score if min_score is None else min_score
    )
    return restore_columns(
        predictions.where(meets_threshold & (F.col("lang_pred") != UNDETERMINED)), docs
    )


def _sum_profiles_by_group(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the text profiles for each group ID.

    Each trigram is weighted by the square root of its count in the text, rounded up, so heavily repeated words
    don't dominate. Integer weights keep the sums exact regardless of how the texts are chunked.
    """
    alphabet, trigrams = _extract_trigrams(texts)
    distinct_trigrams, counts = trigrams.counted()
    encoded = pa.array(distinct_trigrams.values).dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy())
    columns = encoded.indices.to_numpy()[order]
    rows = distinct_trigrams.spread(group_ids)[order]
    weights = np.ceil(counts[order] ** 0.5)

    letter_bits = hash_integers(
        hash_integers(alphabet.view("<u4"))[:, None], np.arange(dimensions // 64)
    )
    rotated = [np.roll(letter_bits, position, axis=1) for position in range(3)]
    letters = np.unravel_index(encoded.dictionary.to_numpy(), (len(alphabet),) * 3)
    bit_counts = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(encoded.dictionary), TRIGRAMS_PER_PRODUCT):
        block = slice(start, start + TRIGRAMS_PER_PRODUCT)
        # A set bit represents -1, so XOR is equivalent to element-wise multiplication.
        trigram_bits = (
            rotated[0][letters[0][block]]
            ^ rotated[1][letters[1][block]]
            ^ rotated[2][letters[2][block]]
        )
        entries = slice(*np.searchsorted(columns, [block.start, block.stop]))
        block_weights = np.zeros(len(bit_counts) * len(trigram_bits), np.float32)
        np.add.at(
            block_weights,
            rows[entries] * len(trigram_bits) + columns[entries] - start,
            weights[entries].astype(np.float32),
        )
        bit_counts += block_weights.reshape(len(bit_counts), -1) @ np.unpackbits(
            trigram_bits.view(np.uint8), axis=1
        ).astype(np.float32)
    return np.bincount(rows, weights, len(bit_counts))[:, None] - 2 * bit_counts


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, Lists]:
    """Return the alphabet and an integer ID for the trigram centred on each letter. Non-letters count as spaces."""
    alphabet, char_indices = encode_characters(pc.utf8_lower(texts))
    space_index = int(np.searchsorted(alphabet.view("<u4"), ord(" ")))
    symbols = np.where(
        np.strings.isalpha(alphabet), np.arange(len(alphabet)), space_index
    ).take(char_indices.values)
    prev_symbols = np.r_[space_index, symbols]
    next_symbols = np.r_[symbols, space_index]
    prev_symbols[char_indices.offsets] = next_symbols[char_indices.offsets] = (
        space_index
    )
    trigram_ids = (prev_symbols[:-1] * len(alphabet) + symbols) * len(
        alphabet
    ) + next_symbols[1:]
    return alphabet, char_indices.holding(trigram_ids).where(symbols != space_index)
