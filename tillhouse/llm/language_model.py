"""Score texts with a hidden Markov language model trained on the corpus itself.

Each text is tokenised into ASCII-lowercased words followed by an end token. Hidden states, which learn to represent
properties such as a language or a type of noise, emit frequent words and the end token directly. All other words
map to a single rare symbol, whose probability is split among them by corpus frequency. This gives every word in an
unbounded vocabulary its own probability while keeping the model sent to tasks at a fixed size: rare word counts
stay in a table and are joined at scoring time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.llm.arrays import Lists
from tillhouse.llm.columns import quoted_col, sanitize_text
from tillhouse.llm.markov import HiddenMarkovModel
from tillhouse.llm.tasks import chunked_arrow_udf, iter_chunk_slices, record, tree_sum
from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import materialize, scratch_scope

# Additive smoothing constant, also used as the count of the out-of-vocabulary token.
PSEUDO_COUNT = 0.1
# Minimum occurrences needed to estimate a word's per-state emission probabilities.
MIN_FREQUENT_COUNT = 5
# Minimum relative frequency, which limits the vocabulary candidates to one million regardless of corpus size.
MIN_FREQUENT_SHARE = 1e-6
# Reserved symbol ids. Frequent words are numbered after these.
END, RARE = 0, 1
MAX_SYMBOLS = 1 << 16

TEXT_CHUNK_BYTES = 1 << 22
TRAINING_BATCH_TOKENS = 1 << 19


@dataclass(frozen=True)
class SymbolVocabulary:
    """Vocabulary for encoding texts, holding the `frequent` words and the corpus `counts` of all symbols."""

    frequent: pa.Array
    counts: np.ndarray

    def symbols(self, texts: pa.Array) -> tuple[Lists, pa.ListArray]:
        """Return each text's symbol ids, including the end token, and its rare words."""
        words, offsets = _extract_words(texts)
        vocab_indices = pc.index_in(words, self.frequent.cast(words.type))
        symbols = (vocab_indices.fill_null(-1).to_numpy() + RARE + 1).astype(np.uint16)
        sequences = Lists(
            np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))
        )
        rare_indices = np.flatnonzero(symbols == RARE)
        return sequences, pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, offsets), words.take(rare_indices)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `word_counts` is a materialized table of each training `word` and its `count`."""

    word_counts: DataFrame
    distinct_words: int
    tokens: SymbolVocabulary
    markov: HiddenMarkovModel

    @property
    def train_tokens(self) -> int:
        return int(self.tokens.counts.sum())


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    states: int = 16,
    frequent_words: int = 30_000,
    iterations: int = 6,
    segment_tokens: int = 512,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary, then train the model with `iterations` Baum-Welch passes over the full corpus.

    Long texts are split into consecutive segments of `segment_tokens` to bound memory use in the backward pass.
    Null texts are treated as empty, and rows are not deduplicated. If the input is empty, every token is unknown.
    """
    if min(states, segment_tokens) < 1 or not 0 <= frequent_words <= MAX_SYMBOLS - 2:
        raise InvalidOptionError(
            f"states and segment_tokens must be positive, and frequent_words under {MAX_SYMBOLS - 1}."
        )
    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    distinct_words, total_words = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    eligible_words = word_counts.where(
        F.col("count") >= max(MIN_FREQUENT_COUNT, MIN_FREQUENT_SHARE * total_words)
    )
    top_words = (
        eligible_words.orderBy(F.desc("count"), "word").limit(frequent_words).toArrow()
    )
    top_counts = top_words["count"].to_numpy()
    vocab = SymbolVocabulary(
        top_words["word"].combine_chunks(),
        np.r_[texts.count(), total_words - top_counts.sum(), top_counts],
    )

    hmm = HiddenMarkovModel.first_guess(vocab.counts + PSEUDO_COUNT, states, seed)
    encode_udf = chunked_arrow_udf(
        lambda chunk: vocab.symbols(chunk)[0].to_bytes(),
        "binary",
        max_bytes=TEXT_CHUNK_BYTES,
    )
    with scratch_scope(docs.sparkSession):
        encoded_df = materialize(texts.select(encode_udf("text").alias("symbols")))
        for _ in range(iterations):
            hmm = hmm.reestimated(_expected_counts(encoded_df, hmm, segment_tokens))
    return LanguageModel(word_counts, distinct_words, vocab, hmm)


def score_texts(
    docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id and the likelihood scores of its full text. Other columns are ignored.

    `score` is the exact log10 probability under the model, and `perplexity` is the per-token perplexity.
    `base_score` is the log10 probability under a smoothed unigram model. `n_tokens` includes the end token, and
    `n_known` counts the tokens seen in training. A null text consists of the end token only. Rows with duplicate
    or null ids are scored independently.
    """
    vocab, hmm = model.tokens, model.markov
    log_counts = np.log10(vocab.counts + PSEUDO_COUNT)
    is_known = vocab.counts > 0
    log_counts[RARE], is_known[RARE] = 0, False

    def compute_metrics(texts: pa.Array) -> pa.Array:
        symbols, rare_words = vocab.symbols(texts)
        return record(
            tokens=symbols.sizes,
            known=symbols.holding(is_known[symbols.values]).reduce(),
            log_counts=symbols.holding(log_counts[symbols.values]).reduce(),
            likelihood=hmm.log10_likelihoods(symbols),
            rare_words=rare_words,
        )

    metrics_schema = "tokens bigint, known bigint, log_counts double, likelihood double, rare_words array<string>"
    metrics = chunked_arrow_udf(
        compute_metrics, metrics_schema, max_bytes=TEXT_CHUNK_BYTES
    )(sanitize_text(text))
    metrics_df = docs.select(quoted_col(doc_id).alias("id"), metrics.alias("measures"))
    metrics_df = materialize(
        metrics_df.select(
            F.monotonically_increasing_id().alias("row"), "id", "measures.*"
        )
    )
    joined_df = metrics_df.join(
        _aggregate_rare_words(metrics_df, model.word_counts), "row", "left"
    )
    joined_df = joined_df.fillna(0, ["rare", "rare_known", "rare_log_counts"])

    def normalise_log_counts(
        log_counts: Column, count_col: str, total_count: int, vocab_size: int
    ) -> Column:
        return log_counts - F.col(count_col) * float(
            np.log10(total_count + PSEUDO_COUNT * (vocab_size + 1))
        )

    distinct_tokens = model.distinct_words + bool(vocab.counts[END])
    baseline = normalise_log_counts(
        F.col("log_counts") + F.col("rare_log_counts"),
        "tokens",
        model.train_tokens,
        distinct_tokens,
    )
    distinct_rare = model.distinct_words - len(vocab.frequent)
    score = F.col("likelihood") + normalise_log_counts(
        F.col("rare_log_counts"), "rare", vocab.counts[RARE], distinct_rare
    )
    return joined_df.select(
        F.col("id").alias(doc_id),
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.col("rare_known")).alias("n_known"),
        baseline.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("tokens")).alias("perplexity"),
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty_indices = np.flatnonzero(pc.binary_length(tokens.values).to_numpy())
    return tokens.values.take(non_empty_indices), np.searchsorted(
        non_empty_indices, tokens.offsets.to_numpy()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            batch["text"], 2 * TEXT_CHUNK_BYTES, len(batch)
        ):
            word_counts = pc.value_counts(_extract_words(batch["text"][chunk_slice])[0])
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _expected_counts(
    encoded_df: DataFrame, hmm: HiddenMarkovModel, segment_tokens: int
) -> np.ndarray:
    float32_hmm = hmm.in_single_precision()

    def iter_segment_batches(sequences: Lists) -> Iterator[Lists]:
        segment_indices = Lists.ranges(0, -(-sequences.sizes // segment_tokens))
        starts = (
            segment_indices.spread(sequences.offsets[:-1])
            + segment_indices.values * segment_tokens
        )
        packed = Lists(
            sequences.values, np.r_[starts, len(sequences.values)]
        ).to_bytes()
        for chunk_slice in iter_chunk_slices(
            packed, TRAINING_BATCH_TOKENS * sequences.values.itemsize, len(packed)
        ):
            yield Lists.from_bytes(packed[chunk_slice], np.uint16)

    def compute_batch_counts(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            map(
                float32_hmm.expected_counts,
                iter_segment_batches(Lists.from_bytes(batch["symbols"], np.uint16)),
            )
        )

    return tree_sum(encoded_df, compute_batch_counts, hmm.parameters)


def _aggregate_rare_words(metrics_df: DataFrame, word_counts: DataFrame) -> DataFrame:
    rare_words = metrics_df.select("row", F.explode("rare_words").alias("word"))
    return (
        lookup(rare_words, word_counts, "word", spread_by="row")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare"),
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + PSEUDO_COUNT)).alias(
                "rare_log_counts"
            ),
        )
    )
