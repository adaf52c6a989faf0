"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004), all in Spark SQL.

The lexicon contains terms with mid-range inverse document frequency (IDF): more common terms are uninformative,
and rarer ones are often noise. A signature is the hash of a text's sorted distinct lexicon terms, so it ignores
order, repetition, case and punctuation. Changing a single lexicon term changes the signature, so a fingerprint
also includes signatures for progressively smaller random subsets of the lexicon. Large subsets distinguish
near-duplicates from exact duplicates, while small ones occasionally match for texts that only partly overlap.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.llm.columns import quoted_col, restore_columns, set_aside, sanitize_text
from tillhouse.operators.frames import with_columns_no_pushdown
from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import materialize

# Keep terms with a document frequency between 1 in 10 and 1 in 2,000.
IDF_BAND = (math.log(10), math.log(2000))
SUBSETS = 32
SUBSET_DECAY = 0.8
# Lexicons with up to this many terms (8 bytes each) are broadcast to every task. Larger ones are joined.
MAX_BROADCAST_TERMS = 500_000

TERM_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
SIGNATURE_SEPARATOR = ":"


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of 64-bit `term` hashes and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, text: str = "text", idf_band: tuple[float, float] = IDF_BAND
) -> Lexicon:
    """Build a lexicon of the terms whose IDF, computed over the full text of all documents, is within `idf_band`.

    IDF is ln(documents / documents containing the term), and a term is a lowercased run of letters and digits.
    Null text is treated as empty, and duplicate rows are counted separately. For an upper IDF bound u, the lexicon
    size is at most exp(u) times the average number of distinct terms per document, regardless of corpus size.
    """
    num_docs = docs.count()
    doc_frequencies = (
        docs.select(F.explode(_hash_terms(sanitize_text(text))).alias("term"))
        .groupBy("term")
        .count()
    )
    in_band = F.log(F.lit(num_docs) / F.col("count")).between(
        idf_band[0] - 1e-12, idf_band[1] + 1e-12
    )
    terms = materialize(doc_frequencies.where(in_band).select("term"))
    return Lexicon(terms, terms.count())


def add_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    output: str = "fingerprint",
    subsets: int = SUBSETS,
    shrinkage: float = SUBSET_DECAY,
    max_shared_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a fingerprint of the full text, formatted as colon-separated hexadecimal signatures.

    Signature k (zero-based) covers a random fraction `shrinkage ** k` of the lexicon, and is blank if the text has
    no terms in that subset. A text with no lexicon terms uses its own hash as its only signature, so it matches
    only exact duplicates. Null text is treated as empty. Preserves all rows; equal texts get equal fingerprints.
    """
    if subsets < 1 or not 0 < shrinkage <= 1:
        raise InvalidOptionError(
            "subsets must be at least 1, and shrinkage above 0 and at most 1."
        )
    df = with_columns_no_pushdown(
        set_aside(docs, given=quoted_col(text)), {"text": sanitize_text("given")}
    )
    df = (
        _filter_terms_by_broadcast(df, lexicon)
        if lexicon.size <= max_shared_terms
        else _filter_terms_by_join(df, lexicon)
    )

    def compute_signature(max_hash: Column, subset_index: Column) -> Column:
        subset = F.filter(
            "terms", lambda term: F.xxhash64(term, subset_index) <= max_hash
        )
        return F.xxhash64(subset)

    max_hashes = [
        F.lit(round(shrinkage**subset_index * 2**64) - 2**63 - 1).cast("bigint")
        for subset_index in range(subsets)
    ]
    empty_signature = F.xxhash64(F.array().cast("array<bigint>"))
    signatures = F.transform(
        F.transform(F.array(*max_hashes), compute_signature),
        lambda sig: F.when(sig != empty_signature, F.hex(sig)),
    )
    fallback = F.concat(
        F.hex(F.xxhash64("text")), F.lit(SIGNATURE_SEPARATOR * (subsets - 1))
    )
    fingerprint = F.when(
        F.size("terms") > 0, F.array_join(signatures, SIGNATURE_SEPARATOR, "")
    ).otherwise(fallback)
    return restore_columns(df, docs, **{output: fingerprint})


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those blank in both. Null if either input is null."""
    signatures = [
        F.split(fingerprint, SIGNATURE_SEPARATOR) for fingerprint in (left, right)
    ]
    matches = F.zip_with(*signatures, lambda x, y: F.when(F.concat(x, y) != "", x == y))
    return F.try_divide(
        F.size(F.filter(matches, lambda is_match: is_match)),
        F.size(F.array_compact(matches)),
    )


def _hash_terms(text: Column) -> Column:
    hashes = F.transform(
        F.split(F.lower(text), TERM_SEPARATORS), lambda term: F.xxhash64(term)
    )
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _filter_terms_by_broadcast(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the sorted lexicon `terms` of each text without a shuffle, by probing the lexicon as a hash table."""
    num_buckets = max(1, lexicon.size // 4)
    term_buckets = lexicon.terms.groupBy(
        F.pmod("term", F.lit(num_buckets)).alias("id")
    ).agg(F.collect_list("term").alias("all"))
    all_buckets = df.sparkSession.range(num_buckets).join(term_buckets, "id", "left")
    hash_table = all_buckets.agg(
        F.sort_array(F.collect_list(F.struct("id", "all")))["all"].alias("table")
    )
    # Lambdas can't contain subqueries, so add the hash table as a column first. All other columns are already
    # computed by then, so Spark inlines it rather than copying it into every row.
    matched_terms = F.filter(
        _hash_terms(F.col("text")),
        lambda term: F.array_contains(F.col("table")[F.pmod(term, num_buckets)], term),
    )
    with_terms = df.withColumn("table", materialize(hash_table).scalar()).select(
        *df.columns, matched_terms.alias("unsorted")
    )
    return with_columns_no_pushdown(with_terms, {"terms": F.sort_array("unsorted")})


def _filter_terms_by_join(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add each text's sorted lexicon `terms` via a join, for any lexicon size. Duplicate texts are exploded once."""
    with_digest = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    terms_by_digest = with_digest.select(
        "digest", _hash_terms(F.col("text")).alias("all")
    ).distinct()
    terms = materialize(terms_by_digest).select(
        "digest", F.explode("all").alias("term")
    )
    matched_terms = lookup(
        terms, lexicon.terms, "term", spread_by="digest", how="inner"
    )
    return lookup(
        with_digest,
        matched_terms.groupBy("digest").agg(
            F.sort_array(F.collect_list("term")).alias("terms")
        ),
        "digest",
    )
