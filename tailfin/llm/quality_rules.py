"""Rule-based quality filtering by the divergence of a document's character and word distributions from its language.

Documents that are too short or too repetitive fail the *base rules*. The rest are profiled with two histograms: one of
character classes, and one of the language's common words plus an "other" bin. Each is compared with the language's
reference histogram using the Jensen-Shannon distance. Common words and references are computed from the whole corpus,
so any language is supported. Only built-in Spark expressions are used, and no text is shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailfin.llm.corpus import (
    drop_first,
    array_sum,
    let,
    fill_empty_string,
    read_corpus_table,
    pack_row_struct,
    split_words,
)
from tailfin.operators.columns import evaluate_once
from tailfin.operators.joins import lookup_join
from tailfin.session import checkpoint

SYMBOLS = "[#*$%&|<>]"
# Each character is binned as whitespace, a plain letter, the first matching class below, or "other".
CHARACTER_CLASSES = (SYMBOLS, r"[\p{Lu}\p{Lt}]", r"\p{N}", "[!?]", r"\p{P}")
_SPACE_OR_PLAIN_LETTER = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]"
_CHARACTER_BINS = len(CHARACTER_CLASSES) + 3

_UNKNOWN_LANGUAGE = ""

BASE_RULES_SQL = r"""
    WITH texts AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT row_no, place, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later
               || ' ' || lead(word, 3) OVER later || ' ' || lead(word, 4) OVER later AS phrase
        FROM (SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
        WINDOW later AS (PARTITION BY row_no ORDER BY place)),
    repeats AS (
        SELECT row_no, count(DISTINCT word_no) AS n_repeat_words
        FROM (SELECT row_no, unnest(range(place, place + 5)) AS word_no
              FROM (SELECT *, count(phrase) OVER (PARTITION BY row_no, phrase) AS found FROM windows) WHERE found > 1)
        GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(words) < 10 OR 100 * coalesce(n_repeat_words, 0) > 20 * len(words) AS base_failed
    FROM texts LEFT JOIN repeats USING (row_no)
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Distances use base-2 logarithms and range from 0 to 1. Small samples diverge by chance, so a histogram with fewer
    than ``min_characters`` or ``min_histogram_words`` items is not checked. For larger ones, the threshold is relaxed
    by ``noise_margin`` times the divergence expected from sampling noise. A language needs ``min_reference_texts``
    distinct texts that pass the base rules to get its own reference histograms. Its common words are the
    ``common_words`` most frequent words of up to ``common_word_length`` characters, i.e. its function words.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    common_words: int = 24
    common_word_length: int = 5
    max_character_distance: float = 0.2
    max_word_distance: float = 0.3
    min_characters: int = 50
    min_histogram_words: int = 50
    noise_margin: float = 3.0
    min_reference_texts: int = 10


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its metrics, ``base_failed``, both distances and the ``kept`` flag.

    ``n_words`` counts the tokens of the full text split on ASCII whitespace, ``word_chars`` their code points and
    ``n_symbols`` the characters matching :data:`SYMBOLS`. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by n-grams that occur more than once.

    Null or empty text has no words and fails. If ``lang`` is null, missing or too rare, the document is compared only
    with the corpus-wide character histogram. A skipped check has a null distance and passes, as does a distance equal
    to its threshold. Duplicate rows are each assessed but count once towards the reference histograms. Empty input
    produces empty output.
    """
    return _assess(documents, F.col("doc_id"), rules)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all input columns."""
    return _assess(documents, pack_row_struct(), rules).filter("kept").select("row.*")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, distances from its language, and ``kept`` flag."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two histograms, or null if either is empty."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(prob == 0, 0.0).otherwise(
            prob * F.log2(2 * prob / (prob + other_prob))
        )

    terms = F.zip_with(
        _normalise_counts(counts),
        _normalise_counts(other_counts),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(array_sum(terms)))


def _assess(
    documents: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    """Compute the quality metrics and ``kept`` flag, and return them alongside ``passthrough_col``."""
    language = (
        F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None)
    )
    language = F.coalesce(language, F.lit(_UNKNOWN_LANGUAGE))
    texts = documents.select(
        passthrough_col, language.alias("lang"), fill_empty_string("text").alias("text")
    )
    with_vocabulary = lookup_join(
        texts, _common_words(texts, rules), "lang", texts.select("lang")
    )
    profiles = checkpoint(
        _build_text_profiles(with_vocabulary, texts.columns[0], rules)
    )
    with_references = lookup_join(
        profiles, _build_reference_histograms(profiles, rules), "lang", profiles
    )

    def build_distance_check(
        name: str, min_items: int, max_distance: float
    ) -> tuple[Column, Column]:
        counts = F.col(f"{name}_counts")
        n_items = array_sum(F.col(f"{name}_counts"))
        distance = F.when(
            n_items >= min_items,
            jensen_shannon_distance(counts, F.col(f"{name}_reference")),
        )
        sampling_noise = F.try_divide(F.size(counts) - 1, 8 * math.log(2) * n_items)
        threshold = F.sqrt(max_distance**2 + rules.noise_margin * sampling_noise)
        return distance, F.coalesce(F.col(f"{name}_distance") <= threshold, F.lit(True))

    character_distance, passes_character_check = build_distance_check(
        "character", rules.min_characters, rules.max_character_distance
    )
    word_distance, passes_word_check = build_distance_check(
        "word", rules.min_histogram_words, rules.max_word_distance
    )
    return with_references.withColumns(
        {"character_distance": character_distance, "word_distance": word_distance}
    ).select(
        texts.columns[0],
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & passes_character_check & passes_word_check).alias(
            "kept"
        ),
        "character_distance",
        "word_distance",
    )


def _common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the case-sensitive ``vocabulary`` of common words for each ``lang``, most frequent first."""
    occurrences = texts.select(
        "lang", F.explode(split_words(F.col("text"))).alias("word")
    )
    counts = (
        occurrences.filter(F.length("word") <= rules.common_word_length)
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    # Spark applies this limit in every task before the window's shuffle, so no task sorts a whole language.
    top_words = counts.withColumn("rank", rank).filter(
        F.col("rank") <= rules.common_words
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top_words.groupBy("lang").agg(ranked_words["word"].alias("vocabulary"))


def _build_text_profiles(
    texts: DataFrame, passthrough_col: str, rules: QualityRules
) -> DataFrame:
    """Compute the base metrics and the character and word histograms for each text."""
    text, words = F.col("text"), F.col("words")
    metrics_df = evaluate_once(texts, "words", split_words(text))
    metrics_df = evaluate_once(
        metrics_df, "word_chars", F.length(F.concat_ws("", words)).cast("long")
    )
    metrics_df = evaluate_once(
        metrics_df, "marks", F.regexp_replace(text, f"{_SPACE_OR_PLAIN_LETTER}++", "")
    )
    metrics_df = evaluate_once(
        metrics_df,
        "class_counts",
        _character_class_counts(F.col("marks"), CHARACTER_CLASSES),
    )
    metrics_df = evaluate_once(
        metrics_df,
        "n_repeat_words",
        _repeated_words(words, rules.window_words).cast("long"),
    )
    n_words = F.size(words).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    space_and_letter_counts = F.array(
        F.length(text) - F.col("word_chars"), F.col("word_chars") - F.length("marks")
    )
    return metrics_df.select(
        passthrough_col,
        "lang",
        F.xxhash64(text).alias("text_hash"),
        n_words.alias("n_words"),
        "word_chars",
        F.col("class_counts")[CHARACTER_CLASSES.index(SYMBOLS)]
        .cast("long")
        .alias("n_symbols"),
        let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        F.concat(space_and_letter_counts, "class_counts").alias("character_counts"),
        _word_counts(words, F.col("vocabulary"), rules).alias("word_counts"),
    )


def _build_reference_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each bin's median frequency per ``lang`` over distinct valid texts. Medians are robust to outliers."""
    valid_profiles = profiles.filter(~F.col("base_failed")).select(
        "lang", "text_hash", "character_counts", "word_counts"
    )
    frequencies = valid_profiles.distinct().select(
        "lang",
        _normalise_counts(F.col("character_counts")).alias("characters"),
        _normalise_counts(F.col("word_counts")).alias("words"),
    )

    def compute_bin_medians(name: str, n_bins: int) -> Column:
        medians = [
            F.percentile_approx(F.col(name)[index], 0.5, 1000)
            for index in range(n_bins)
        ]
        return F.when(F.count("*") >= rules.min_reference_texts, F.array(*medians))

    references = checkpoint(
        frequencies.rollup("lang").agg(
            compute_bin_medians("characters", _CHARACTER_BINS).alias("characters"),
            compute_bin_medians("words", rules.common_words + 1).alias("words"),
        )
    )
    corpus_reference = (
        references.filter(F.col("lang").isNull()).select("characters").scalar()
    )
    language_references = references.filter(F.col("lang") != _UNKNOWN_LANGUAGE)
    languages = (
        profiles.select("lang").distinct().join(language_references, "lang", "left")
    )
    return languages.select(
        "lang",
        F.coalesce("characters", corpus_reference).alias("character_reference"),
        F.col("words").alias("word_reference"),
    )


def _character_class_counts(text: Column, classes: tuple[str, ...]) -> Column:
    """Count characters per class, then unmatched ones. Each class is stripped in turn to shorten later scans."""
    if not classes:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"{classes[0]}++", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)),
            _character_class_counts(rest, classes[1:]),
        ),
    )


def _word_counts(words: Column, vocabulary: Column, rules: QualityRules) -> Column:
    """Return the count of each vocabulary word, followed by the out-of-vocabulary count."""
    short_words = F.filter(
        words, lambda word: F.length(word) <= rules.common_word_length
    )
    ranks = F.array_remove(
        F.transform(short_words, lambda word: F.array_position(vocabulary, word)), 0
    )
    # Add one sentinel per rank so that every rank has a start position in the sorted array.
    all_ranks = F.sequence(F.lit(1).cast("long"), F.lit(rules.common_words + 1))

    def build_histogram(starts: Column) -> Column:
        run_lengths = F.zip_with(
            starts, drop_first(starts, 1), lambda start, end: end - start - 1
        )
        counts = F.slice(run_lengths, 1, rules.common_words)
        return F.array_append(
            counts, F.size(words) - F.array_max(starts) + rules.common_words + 1
        )

    return let(
        F.sort_array(F.concat(ranks, all_ranks)),
        lambda sorted_ranks: let(
            F.transform(all_ranks, lambda rank: F.array_position(sorted_ranks, rank)),
            build_histogram,
        ),
    )


def _repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once.

    Hashes identify the few candidate duplicates, and only those are compared by their text.
    """

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, width)).alias("phrase"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.zip_with(
            starts,
            drop_first(starts, 1),
            lambda start, next_start: F.least(next_start - start, F.lit(width)),
        )
        return array_sum(span_lengths)

    def count_repeated_words(hashes: Column) -> Column:
        # Pack each n-gram's hash and start position into one long, since primitives sort fastest.
        packed_keys = F.transform(
            hashes, lambda value, start: F.shiftleft(value.cast("long"), 32) + start
        )
        candidates = _find_duplicates(
            packed_keys,
            lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0,
        )
        ngrams = F.transform(
            candidates, lambda key: build_ngram(key.bitwiseAND(0x7FFFFFFF).cast("int"))
        )
        duplicate_starts = _find_duplicates(
            ngrams,
            lambda left, right: left["phrase"] == right["phrase"],
            lambda ngram: ngram["start"],
        )
        return let(F.sort_array(duplicate_starts), count_covered_words)

    hashes = F.slice(
        _window_hashes(words, width), 1, F.greatest(F.size(words) - width + 1, F.lit(0))
    )
    return let(
        hashes,
        lambda ngram_hashes: F.when(
            _count_duplicates(ngram_hashes) > 0, count_repeated_words(ngram_hashes)
        ).otherwise(0),
    )


def _window_hashes(items: Column, width: int, current_width: int = 1) -> Column:
    """Hash the window of ``width`` items at each position by recursively doubling windows of ``current_width``."""
    step = min(current_width, width - current_width)
    merged_hashes = F.zip_with(
        items, drop_first(items, step), lambda left, right: F.hash(left, right)
    )
    if current_width + step == width:
        return merged_hashes
    return let(
        merged_hashes,
        lambda hashes: _window_hashes(hashes, width, current_width + step),
    )


def _find_duplicates(
    items: Column,
    is_match: Callable[[Column, Column], Column],
    value_fn: Callable[[Column], Column] = lambda item: item,
) -> Column:
    """Return the distinct ``value_fn`` values of items for which ``is_match`` holds with a neighbour in sort order."""

    def pair_if_match(left: Column, right: Column) -> Column:
        return F.when(is_match(left, right), F.array(value_fn(left), value_fn(right)))

    pairs = let(
        F.sort_array(items),
        lambda sorted_items: F.zip_with(
            sorted_items, drop_first(sorted_items, 1), pair_if_match
        ),
    )
    return F.array_distinct(F.flatten(F.array_compact(pairs)))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _normalise_counts(counts: Column) -> Column:
    return let(
        array_sum(counts),
        lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
    )
