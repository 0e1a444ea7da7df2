"""Benchmark contamination detection using a positional inverted index, implemented entirely with DataFrame operations.

The index is built once and can be reused for any benchmark. As in search engines, it is partitioned by document: each
file holds the postings for its own documents, so a frequent term's posting list is spread across all files. Posting
lists are retrieved by joining on the term, so files do not need to be sorted. Building the index therefore requires no
shuffle or sort, and each task streams its postings directly to its output file.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    first,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from rooftally.functions.arrays import bind
from rooftally.llm.corpus import apply_annotations, apply_preserving_columns
from rooftally.operators.joins import SizedTable, materialize_with_size
from rooftally.sources.folders import CommitLog

# A word is a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually because Java's
# regex engine looks up single characters in a bit set but checks ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Parquet compresses per page. Letting pages reach 1 MB instead of stopping at 20,000 rows puts more repeated terms in
# each page. Dictionary encoding is disabled for positions because it hides the sequences that repeat across texts.
_INDEX_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 2**18,
    "parquet.enable.dictionary#position": False,
}


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection.

    A phrase is an n-gram of `window_words` words from a benchmark item, or the whole item if it is shorter. It matches
    at a document position if every word is within `slop` positions of where an exact match would put it. A document is
    contaminated if matches cover at least 1 / `one_in` of its words. Candidates are found by intersecting the posting
    lists of each phrase's `probe_terms` rarest words; `probe_terms` does not affect the results.
    """

    window_words: int = 13
    slop: int = 0
    one_in: int = 20
    probe_terms: int = 2


def words(text: str | Column) -> Column:
    """Tokenize text into words, lowercasing ASCII letters only. Null input yields an empty array."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Commit an index with one posting per word occurrence to `path` and return the stored postings.

    Each posting has a `term` (word hash), a `variant` (full-text hash) and the word's `position`.
    """
    variant = xxhash64("text").alias("variant")
    tokens = docs.select(variant, "text").select(
        "variant", posexplode(words("text")).alias("position", "word")
    )
    postings = tokens.select(xxhash64("word").alias("term"), "variant", "position")
    with CommitLog(docs.sparkSession, path).commit() as output_dir:
        postings.write.options(**_INDEX_WRITE_OPTIONS).parquet(
            output_dir, compression="zstd"
        )
    return docs.sparkSession.read.schema(postings.schema).parquet(output_dir)


def find_overlap(
    docs: DataFrame,
    index: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Match documents against benchmark items (`item_id`, `text`) using the documents' inverted `index`.

    Adds `matches` (each matched `phrase` with its `item_ids` and the word positions where it `starts`), `n_words`,
    `n_hit` (words covered by matches), `item_ids` (all matched items, sorted as strings) and `contaminated`.

    Each row's result depends only on its text, and a text with no words is never contaminated. Items with no words
    never match, items sharing an ID count once, and items with a null ID count toward `n_hit` but are not listed.
    """
    return apply_annotations(
        docs,
        _find_candidates(index, benchmark, settings),
        lambda candidates: _compute_overlap(candidates, settings),
    )


def drop_contaminated(
    docs: DataFrame,
    index: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Filter out contaminated rows, preserving the columns of `docs`."""
    return apply_preserving_columns(
        docs,
        lambda df: find_overlap(df, index, benchmark, settings).where(
            "NOT contaminated"
        ),
    )


def _find_candidates(
    index: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return per-text annotations listing the phrases whose probe terms occur at the expected relative positions."""
    phrases = _extract_phrases(benchmark, settings.window_words)
    probe_hits = index.join(
        _select_probe_terms(phrases, index, settings.probe_terms).for_join, "term"
    )
    exact_start = col("position") - col("offset")
    start = (
        explode(sequence(exact_start - settings.slop, exact_start + settings.slop))
        if settings.slop
        else exact_start
    )
    aligned_hits = probe_hits.withColumn("start", start).where("start >= 0")
    hits_by_start = aligned_hits.groupBy("variant", "phrase_id", "start", "all_probes")
    full_hits = hits_by_start.agg(bit_or("probe").alias("found")).where(
        "found = all_probes"
    )
    phrase_starts = full_hits.groupBy("variant", "phrase_id").agg(
        sort_array(collect_list("start")).alias("starts")
    )
    candidate = struct("starts", "phrase", "item_ids")
    candidates = phrase_starts.join(phrases.for_join, "phrase_id")
    return candidates.groupBy("variant").agg(
        sort_array(collect_list(candidate)).alias("note")
    )


def _extract_phrases(benchmark: DataFrame, ngram_size: int) -> SizedTable:
    """Return each distinct `phrase` with a `phrase_id` and the `item_ids` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), words("text").alias("words")
    ).where("size(words) > 0")
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    by_phrase = items.withColumn("first", explode(starts)).groupBy(
        F.slice("words", "first", ngram_size).alias("phrase")
    )
    phrases = by_phrase.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    return materialize_with_size(
        phrases.withColumn("phrase_id", monotonically_increasing_id())
    )


def _select_probe_terms(
    phrases: SizedTable, index: DataFrame, n_probes: int
) -> SizedTable:
    """Select each phrase's rarest terms, with their `offset`, `probe` bit and the combined `all_probes` bitmask.

    Phrases containing a word that is not in the corpus are excluded.
    """
    exploded_words = posexplode("phrase").alias("offset", "word")
    phrase_terms = phrases.frame.select(
        "phrase_id", size("phrase").alias("length"), exploded_words
    )
    phrase_terms = phrase_terms.withColumn("term", xxhash64("word"))
    query_terms = materialize_with_size(phrase_terms.select("term").distinct())
    term_counts = (
        index.join(query_terms.for_join, "term", "left_semi")
        .groupBy("term")
        .agg(count("*").alias("postings"))
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("postings"), "offset"
    )
    ranked_terms = phrase_terms.join(
        materialize_with_size(term_counts).for_join, "term", "left"
    ).withColumns(
        {
            "rank": row_number().over(rarity_window) - 1,
            "shortest": first("postings").over(rarity_window),
        }
    )
    rarest_terms = ranked_terms.where(
        (col("rank") < n_probes) & col("shortest").isNotNull()
    )
    bitmask_exprs = (
        "shiftleft(1L, rank) AS probe",
        f"shiftleft(1L, least(length, {n_probes:d})) - 1 AS all_probes",
    )
    return materialize_with_size(
        rarest_terms.selectExpr("term", "phrase_id", "offset", *bitmask_exprs)
    )


def _compute_overlap(candidates: Column, settings: OverlapSettings) -> Column:
    def build_summary(overlap: Column) -> Column:
        matches = overlap["matches"]
        n_words = overlap["n_words"]
        n_hit = size(
            array_distinct(flatten(transform(matches, _covered_positions)))
        ).cast("bigint")
        return struct(
            matches.alias("matches"),
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            sort_array(array_distinct(flatten(matches["item_ids"]))).alias("item_ids"),
            (settings.one_in * n_hit >= greatest(n_words, lit(1))).alias(
                "contaminated"
            ),
        )

    verified = when(
        candidates.isNotNull(),
        bind(
            words("text"),
            lambda doc_words: _verify_candidates(candidates, doc_words, settings.slop),
        ),
    )
    n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    return bind(
        struct(coalesce(verified, array()).alias("matches"), n_words.alias("n_words")),
        build_summary,
    )


def _verify_candidates(candidates: Column, doc_words: Column, slop: int) -> Column:
    """Return the candidates whose full phrase occurs in `doc_words`, keeping only the matching start positions."""

    def matches_at(phrase: Column, start: Column) -> Column:
        def is_within_slop(word: Column, offset: Column) -> Column:
            allowed_positions = sequence(start + offset - slop, start + offset + slop)
            return exists(
                allowed_positions,
                lambda position: get(doc_words, position).eqNullSafe(word),
            )

        if not slop:
            return F.slice(doc_words, start + 1, size(phrase)) == phrase
        return (start + size(phrase) <= size(doc_words)) & (
            size(F.filter(phrase, is_within_slop)) == size(phrase)
        )

    def filter_starts(candidate: Column) -> Column:
        return candidate.withField(
            "starts",
            F.filter(
                candidate["starts"],
                lambda start: matches_at(candidate["phrase"], start),
            ),
        )

    return F.filter(
        transform(candidates, filter_starts), lambda match: size(match["starts"]) > 0
    )


def _covered_positions(match: Column) -> Column:
    """Return the word positions covered by all occurrences of a matched phrase."""
    return flatten(
        transform(
            match["starts"],
            lambda start: sequence(start, start + size(match["phrase"]) - 1),
        )
    )
