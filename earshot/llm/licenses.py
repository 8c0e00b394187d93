"""Detect license notices, including reworded ones, with an exact set-containment join.

A *block* of text matches a template if it contains at least a threshold fraction of the template's
distinct words. Words are sorted by corpus frequency, rarest first, and the length, prefix and
positional filters of Xiao et al. (2008) prune most candidate pairs with no false negatives.

Only built-in Spark functions are used. Broadcast and collected data is bounded by the size of the
templates.
"""

import math
import re
import string
from collections.abc import Iterable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.license_texts import PHRASES, TEMPLATES
from earshot.operators.joins import null_safe_join

# Words are separated by ASCII control characters, spaces and punctuation. These are listed
# individually because Java's regex engine checks a list with one lookup but needs a call per range.
_WORD_SEPARATOR_PATTERN = "[{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
# A block ends at a blank line or where a sentence ends a line, so wrapped lines stay together.
_BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing A-Z."""
    return _split_words(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_phrase_positions(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Return the ``start`` (zero-based word offset) and ``label`` of every phrase occurrence."""
    tokenized_phrases = [
        (tokens, label)
        for phrase, label in phrases.items()
        if (tokens := _tokenize_literal(phrase))
    ]
    no_matches = F.array().cast("array<struct<start: long, label: string>>")

    def find_occurrences(text_tokens: Column, tokens: list[str], label: str) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = F.slice(text_tokens, start + 1, len(tokens)) == F.lit(tokens)
            occurrence = F.struct(
                start.cast("long").alias("start"), F.lit(label).alias("label")
            )
            return F.when((word == tokens[0]) & is_match, occurrence)

        return F.array_compact(F.transform(text_tokens, match_at))

    matches = F.transform(
        F.array(tokenize_words(text)),
        lambda text_tokens: F.concat(
            no_matches, *(find_occurrences(text_tokens, *x) for x in tokenized_phrases)
        ),
    )
    prefilter_pattern = "|".join(
        _WORD_SEPARATOR_PATTERN.join(tokens) for tokens, _ in tokenized_phrases
    )
    return F.when(text.rlike(f"(?i){prefilter_pattern}"), matches[0]).otherwise(
        no_matches
    )


def match_templates(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all matches as ``doc_id``, ``block``, ``template``, ``label`` and ``containment``.

    ``templates`` maps template texts to labels, and ``block`` is zero-based. A null text has no
    blocks, a template with no words matches nothing, and duplicate rows yield their matches once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0, at most 1")
    min_containment = Fraction(threshold).limit_denominator(10_000)
    token_sets = {
        template: set(tokens)
        for template in templates
        if (tokens := _tokenize_literal(template))
    }
    required_overlaps = {
        template: math.ceil(min_containment * len(tokens))
        for template, tokens in token_sets.items()
    }
    vocabulary = _sort_by_frequency(
        docs.select(tokenize_words(text)), set().union(*token_sets.values())
    )
    rank = {word: position for position, word in enumerate(vocabulary)}
    sorted_tokens = {
        template: sorted(tokens, key=rank.get)
        for template, tokens in token_sets.items()
    }
    postings = [
        (
            word,
            template,
            templates[template],
            tokens,
            required_overlaps[template],
            len(tokens) - position - 1,
        )
        for template, tokens in sorted_tokens.items()
        for position, word in enumerate(
            tokens[: len(tokens) - required_overlaps[template] + 1]
        )
    ]

    min_overlap = min(required_overlaps.values(), default=1)
    n_tokens = F.size("tokens")
    required_overlap = F.col("needed")
    blocks = (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.posexplode(F.split(text, _BLOCK_END_PATTERN)),
        )
        .toDF("doc_id", "block", "text")
        .filter(_contains_any_word(F.col("text"), {posting[0] for posting in postings}))
        .withColumn(
            "tokens",
            F.explode(
                F.array(_intersect_vocabulary(tokenize_words("text"), vocabulary))
            ),
        )
        .filter(n_tokens >= min_overlap)
    )
    prefix = F.posexplode(F.slice("tokens", 1, n_tokens - min_overlap + 1)).alias(
        "place", "word"
    )
    max_remaining_overlap = F.least("later_in_template", n_tokens - F.col("place") - 1)
    candidates = (
        blocks.select("doc_id", "block", "tokens", prefix)
        .join(F.broadcast(_build_postings_table(docs.sparkSession, postings)), "word")
        .filter(
            (n_tokens >= required_overlap)
            & (F.col("place") <= n_tokens - required_overlap)
        )
        .groupBy(
            "doc_id",
            "block",
            "tokens",
            "template",
            "label",
            "template_tokens",
            "needed",
        )
        .agg((F.count("*") + F.min(max_remaining_overlap)).alias("at_most"))
        .filter(F.col("at_most") >= required_overlap)
    )
    overlap = F.size(F.array_intersect("tokens", "template_tokens"))
    verified = F.when(
        overlap >= required_overlap, F.array(overlap / F.size("template_tokens"))
    )
    # Use explode: a plain filter would be pushed down, verifying before the positional filter.
    containment = F.explode(verified).alias("containment")
    return candidates.select("doc_id", "block", "template", "label", containment)


def scan(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan the full text of each row in ``docs`` for licenses, returning one row per input row.

    The output has ``doc_id``, ``n_words``, ``places`` (from :func:`find_phrase_positions`), the
    sorted ``labels`` of all matching phrases and templates, and a ``score``: 1 if a phrase occurs
    in the text, otherwise the highest containment of a matching template, or 0 if none match. Null
    text is treated as empty. Rows with the same id, including null, share their template matches.
    """
    template_matches = (
        match_templates(docs, templates, threshold, doc_id, text)
        .groupBy("doc_id")
        .agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("best")
        )
    )
    text_or_empty = F.coalesce(text, F.lit(""))
    phrase_results = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.size(_split_words(text_or_empty)).cast("long").alias("n_words"),
        find_phrase_positions(text_or_empty, phrases).alias("places"),
    )
    labels = F.array_union("places.label", F.coalesce("matched", F.array()))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.zeroifnull("best"))
    return null_safe_join(phrase_results, template_matches, ["doc_id"], "left").select(
        *phrase_results.columns,
        F.sort_array(labels).alias("labels"),
        score.alias("score"),
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _WORD_SEPARATOR_PATTERN), "")


def _tokenize_literal(text: str) -> list[str]:
    return [
        word
        for word in re.split(_WORD_SEPARATOR_PATTERN, text.translate(_LOWER_CASE))
        if word
    ]


def _sort_by_frequency(tokenized_docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by corpus frequency. Other words cannot affect an overlap."""
    corpus_words = tokenized_docs.toDF("words").select(
        F.explode_outer("words").alias("word")
    )
    vocabulary_words = corpus_words.filter(F.col("word").isin(sorted(vocabulary)))
    counts = dict(vocabulary_words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _contains_any_word(text: Column, words: Iterable[str]) -> Column:
    return F.exists(tokenize_words(text), lambda word: word.isin(sorted(words)))


def _intersect_vocabulary(tokens: Column, vocabulary: list[str]) -> Column:
    return F.array_intersect(F.lit(vocabulary).cast("array<string>"), tokens)


def _build_postings_table(spark: SparkSession, postings: list[tuple]) -> DataFrame:
    """Build the inverted index of template prefix words as a DataFrame of literals."""
    fields = (
        "word: string, template: string, label: string, template_tokens: array<string>,"
        " needed: int, later_in_template: int"
    )
    rows = F.array(*(F.struct(*map(F.lit, posting)) for posting in postings))
    return spark.range(0, 1, 1, 1).select(
        F.inline(rows.cast(f"array<struct<{fields}>>"))
    )
