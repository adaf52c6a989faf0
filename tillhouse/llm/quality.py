"""An interpretable quality classifier: an additive model over text statistics, stored as small lookup tables.

The features are language-independent: they describe character classes, words, lines and
repetition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.llm.additive import AdditiveModel, fit_additive_model
from tillhouse.llm.arrays import Lists, span_hashes
from tillhouse.llm.columns import quoted_col, sanitize_text
from tillhouse.llm.tasks import chunked_arrow_udf
from tillhouse.llm.text import Words, encode_characters, hash_shingles
from tillhouse.operators.sampling import sample_exactly
from tillhouse.sources.folders import materialize

MAX_TRAINING_ROWS = 100_000
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
# Common prose punctuation and sentence terminators. Special characters outside PUNCTUATION count as symbols.
PUNCTUATION = ".,;:'\"()-?"
SENTENCE_ENDS = b'.!?"'

FEATURES = (
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "sentence_end_share",
    "mean_line_words",
    "finished_line_share",
    "repeated_line_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_2gram_share",
    "repeated_5gram_share",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    rounds: int = 40,
    pairs: int = 8,
    seed: int = 0,
) -> AdditiveModel:
    """Train a binary classifier on the full text of the documents listed in `labels`.

    Training uses at most `max_training_rows` labelled rows, sampled by id hash. This bounds both the label
    broadcast and the features collected to the driver; the texts stay on the executors. Null ids and labels other
    than 0 or 1 are skipped, null text is treated as empty, and rows are not deduplicated.
    """
    if max_training_rows < 1:
        raise InvalidOptionError("max_training_rows must be at least 1.")

    def downsample(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        if (row_count := materialized_df.count()) <= max_training_rows:
            return materialized_df
        random_value = RowRandomGenerator(seed, "quality", F.col("id")).fraction(
            "training"
        )
        return sample_exactly(
            materialized_df,
            row_count,
            max_training_rows,
            random_value,
            materialized_df.columns,
        )

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return Lists.of_sizes(
            extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        ).to_arrow()

    labels_df = labels.select(
        quoted_col(doc_id).alias("id"), quoted_col(label).cast("double").alias("label")
    )
    labels_df = downsample(labels_df.where("id IS NOT NULL AND label IN (0, 1)"))
    texts_df = docs.select(
        quoted_col(doc_id).alias("id"), sanitize_text(text).alias("text")
    ).join(F.broadcast(labels_df), "id")
    features_df = texts_df.select(
        "id",
        "label",
        chunked_arrow_udf(extract_feature_lists, "array<double>")("text").alias(
            "features"
        ),
    )
    examples = downsample(features_df).orderBy(*features_df.columns).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), rounds, pairs)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add a `score` column with the probability of label 1, based only on the full text.

    Preserves all rows and needs no shuffle. Null text is scored as an empty string, whose features are all 0.
    """
    score_udf = chunked_arrow_udf(
        lambda texts: pa.array(model.probability(extract_text_features(texts))),
        "double",
    )
    return docs.withColumn("score", score_udf(sanitize_text(text)))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    words = Words.of(texts)
    word_hashes = words.hashes()
    features = {
        **_character_shares(texts),
        **_layout_features(words, word_hashes),
        **_repetition_features(word_hashes),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _character_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    alphabet, char_indices = encode_characters(texts)
    class_masks = {
        "upper_case_share": np.strings.isupper(alphabet),
        "lower_case_share": np.strings.isalpha(alphabet),
        "digit_share": np.strings.isdigit(alphabet),
        "space_share": np.strings.isspace(alphabet),
        "punctuation_share": np.isin(alphabet, list(PUNCTUATION)),
        "symbol_share": np.ones(len(alphabet), bool),
    }
    class_indices = np.argmax(list(class_masks.values()), axis=0)
    bin_indices = char_indices.rows() * len(class_masks) + class_indices.take(
        char_indices.values
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * len(class_masks)).reshape(
        -1, len(class_masks)
    )
    return dict(zip(class_masks, counts.T / np.maximum(char_indices.sizes, 1)))


def _layout_features(words: Words, word_hashes: Lists) -> dict[str, np.ndarray]:
    lengths = words.stops - words.starts
    ends_sentence = np.isin(
        words.text_bytes.values[words.stops - 1], list(SENTENCE_ENDS)
    )
    lines, line_stops = words.lines()
    return {
        "words": word_hashes.sizes,
        "mean_word_bytes": _mean(word_hashes.holding(lengths)),
        "short_word_share": _mean(word_hashes.holding(lengths <= SHORT_WORD_BYTES)),
        "long_word_share": _mean(word_hashes.holding(lengths >= LONG_WORD_BYTES)),
        "sentence_end_share": _mean(word_hashes.holding(ends_sentence)),
        "mean_line_words": _mean(lines.holding(line_stops - lines.values)),
        "finished_line_share": _mean(lines.holding(ends_sentence[line_stops - 1])),
        "repeated_line_share": _repeated_share(
            lines.holding(span_hashes(word_hashes.values, lines.values, line_stops))
        ),
    }


def _repetition_features(word_hashes: Lists) -> dict[str, np.ndarray]:
    distinct_hashes, counts = word_hashes.counted()
    return {
        "top_word_share": distinct_hashes.holding(counts).reduce(np.maximum)
        / np.maximum(word_hashes.sizes, 1),
        "repeated_word_share": _repeated_share(word_hashes),
        "repeated_2gram_share": _repeated_share(hash_shingles(word_hashes, 2)),
        "repeated_5gram_share": _repeated_share(hash_shingles(word_hashes, 5)),
    }


def _mean(lists: Lists) -> np.ndarray:
    return lists.reduce() / np.maximum(lists.sizes, 1)


def _repeated_share(lists: Lists) -> np.ndarray:
    return (lists.sizes - lists.distinct().sizes) / np.maximum(lists.sizes, 1)
