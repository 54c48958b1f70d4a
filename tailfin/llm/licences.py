"""Detect licences by comparing the word bigrams of documents and licence templates with the Dice coefficient.

A licence may be a whole file or one sentence of a long article, so the full text and each paragraph, line and sentence
are compared as separate *passages*. The templates are embedded in the query plan as a literal, so the scan uses only
row-level built-in expressions, with no join or shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.corpus import drop_first, let, fill_empty_string, read_corpus_table
from tailfin.llm.licence_templates import TEMPLATES
from tailfin.operators.columns import nested_literal, evaluate_once

# Years and holders vary between copies, so copyright statements are stripped up to the end of the sentence.
_COPYRIGHT_STATEMENT = (
    r"(?m)^[^\p{L}\p{N}\n©]*+(?:copyright|©)[ (c)©]*+[0-9]{4}[^.\n]*+"
)
_WORD_SEPARATOR = r"[^a-z\p{L}\p{N}]++"
_PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s", r"[.!?]\s|\n")
_MATCH_SCHEMA = "struct<licence: string, dice: double>"


def scan_licences(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.85,
) -> DataFrame:
    """Return one row per document: ``doc_id``, the best ``licence`` and its ``dice``, and all ``matches``, best first.

    Texts and templates are lowercased and stripped of copyright statements and punctuation, and "licence" is normalised
    to "license". A passage matches its most similar template if the Dice coefficient is at least ``min_dice``. Ties are
    broken by licence name, and each licence is listed once. Texts are not truncated. If nothing matches, as with null
    or empty text, ``licence`` and ``dice`` are null and ``matches`` is empty. Duplicate rows and null ids are
    preserved, and empty input produces empty output.
    """
    catalogue = _build_template_catalogue(documents.sparkSession, templates, min_dice)
    vocabulary = sorted(
        {bigram for template in catalogue for bigram in template["bigrams"]}
    )
    all_templates = nested_literal(
        catalogue,
        "array<struct<licence: string, bigrams: array<string>, least: int, most: int>>",
    )
    text = F.col("text")
    candidates = F.col("candidates")

    def select_candidates(shared: Column) -> Column:
        """Prune templates by their overlap with the full text, an upper bound on their overlap with any passage."""
        return F.filter(
            all_templates,
            lambda template: (F.size(shared) >= template["least"])
            & (_count_shared_bigrams(shared, template) >= template["least"]),
        )

    # Use SQL because isin makes a JVM call for each of the many bigrams. Bigrams contain no quotes and are never empty.
    vocabulary_sql = "', '".join(vocabulary)
    shared_bigrams = F.array_distinct(
        F.expr(f"filter(bigrams, bigram -> bigram IN ('{vocabulary_sql}'))")
    )
    passages = F.array_distinct(
        F.concat(
            F.array(text), *[F.split(text, pattern) for pattern in _PASSAGE_BREAKS]
        )
    )
    passage_matches = F.array_compact(
        F.transform(
            passages, lambda passage: _best_match(passage, candidates, min_dice)
        )
    )
    matches = F.when(
        F.size(candidates) > 0, _deduplicate_by_licence(passage_matches)
    ).otherwise(nested_literal([], f"array<{_MATCH_SCHEMA}>"))
    scanned = evaluate_once(
        documents.select("doc_id", "text"),
        "text",
        _normalise_text(fill_empty_string("text")),
    )
    scanned = scanned.withColumn("bigrams", _bigrams(text)).select(
        "doc_id", "text", shared_bigrams.alias("shared")
    )
    scanned = evaluate_once(
        scanned, "candidates", let(F.col("shared"), select_candidates)
    )
    best = F.get("matches", 0)
    return evaluate_once(scanned, "matches", matches).select(
        "doc_id",
        best["licence"].alias("licence"),
        best["dice"].alias("dice"),
        "matches",
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licences and their similarity scores for every document in the corpus."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def _build_template_catalogue(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], min_dice: float
) -> list[dict]:
    """Return each template's bigrams and the bounds (``least``, ``most``) on the bigram count of a matching passage.

    A Dice coefficient of ``t`` requires the smaller set and the overlap to be at least ``t / (2 - t)`` of the larger.
    """
    records = [
        {"licence": licence, "text": text}
        for licence, texts in templates.items()
        for text in texts
    ]
    df = spark.range(0, 1, 1, 1).select(
        F.inline(
            nested_literal(records, "array<struct<licence: string, text: string>>")
        )
    )
    bigram_sets = df.select(
        "licence",
        F.array_distinct(_bigrams(_normalise_text(F.col("text")))).alias("bigrams"),
    )
    ratio = min_dice / (2 - min_dice) * (1 - 1e-9)
    bounds = {
        "least": F.ceil(F.size("bigrams") * ratio),
        "most": F.floor(F.size("bigrams") / ratio),
    }
    return [
        row.asDict() for row in bigram_sets.withColumns(bounds).collect() if row.bigrams
    ]


def _normalise_text(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_STATEMENT, ""),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _bigrams(text: Column) -> Column:
    def pair_adjacent_words(words: Column) -> Column:
        joined = F.zip_with(
            words,
            drop_first(words, 1),
            lambda first, second: F.concat_ws(" ", first, second),
        )
        return F.slice(joined, 1, F.greatest(F.size(words) - 1, F.lit(0)))

    return let(F.array_remove(F.split(text, _WORD_SEPARATOR), ""), pair_adjacent_words)


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(F.array_intersect(bigrams, template["bigrams"]))


def _best_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return the best match among templates of compatible size, or null if none reaches ``min_dice``."""

    def select_best(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            dice = (
                2
                * _count_shared_bigrams(bigrams, template)
                / (F.size(bigrams) + F.size(template["bigrams"]))
            )
            return F.struct(template["licence"].alias("licence"), dice.alias("dice"))

        candidates = F.filter(
            templates,
            lambda template: F.size(bigrams).between(
                template["least"], template["most"]
            ),
        )
        return F.get(
            _sort_matches(
                F.filter(
                    F.transform(candidates, score_template),
                    lambda match: match["dice"] >= min_dice,
                )
            ),
            0,
        )

    return let(F.array_distinct(_bigrams(passage)), select_best)


def _sort_matches(matches: Column) -> Column:
    keyed = F.transform(
        matches,
        lambda match: F.struct((-match["dice"]).alias("rank"), match.alias("match")),
    )
    return F.sort_array(keyed)["match"]


def _deduplicate_by_licence(matches: Column) -> Column:
    return let(
        _sort_matches(F.array_distinct(matches)),
        lambda ranked: F.filter(
            ranked,
            lambda match, i: F.array_position(ranked["licence"], match["licence"])
            == i + 1,
        ),
    )
