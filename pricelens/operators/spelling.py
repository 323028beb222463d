"""Distinguish spelling variants of a word from different words with similar spellings.

String similarity is not enough: "Liq" abbreviates "Liqueur", but "Gin" does not abbreviate
"Ginger". Each word therefore has a lexicon entry with its frequency in names (``uses``). A typo is
far rarer than the correct word, while two real words both recur. Manual labels override these
heuristics: the rarer word's entry lists the other under ``same_as`` or ``differs_from``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEXICON_ENTRY_FIELDS = ("word", "uses", "same_as", "differs_from")

# A given typo is assumed to repeat less than once per this many uses of the correct word.
_USES_PER_REPEAT = 20
# Minimum frequency ratio for accepting an edit that often produces a different real word.
_DOMINANCE_FACTOR = 4


def build_lexicon(names: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Build one row of ``LEXICON_ENTRY_FIELDS`` per word. Names with equal ``words`` count once.

    ``labels`` records whether ``word`` and ``other`` are the ``same``, with each pair in both orders.
    """
    occurrences = (
        names.select("words").distinct().select(F.explode("words").alias("word"))
    )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("uses"))
    empty_array = F.array().cast("array<string>")
    if labels is None:
        return word_counts.withColumns(
            {"same_as": empty_array, "differs_from": empty_array}
        )

    def collect_other_words(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("other"))))

    # Store labels on the rarer word: a common word has many typos, but a typo resembles few words.
    is_other_as_frequent = F.col("other_uses") >= F.col("uses")
    is_same = F.col("same")
    return (
        word_counts.join(
            labels.join(word_counts.toDF("other", "other_uses"), "other"),
            "word",
            "left",
        )
        .groupBy("word", "uses")
        .agg(
            collect_other_words(is_other_as_frequent & is_same),
            collect_other_words(is_other_as_frequent & ~is_same),
        )
        .toDF(*LEXICON_ENTRY_FIELDS)
    )


def look_alike(word: Column, other: Column) -> Column:
    """Check whether either word could be a typo or an abbreviation of the other."""
    is_first_shorter = F.length(word) <= F.length(other)
    shorter, longer = _order_pair(is_first_shorter, word, other)
    return (
        _is_mistyped(shorter, longer)
        | _has_substitution(shorter, longer)
        | _is_truncation(shorter, longer)
        | _is_contraction(shorter, longer)
    )


def respells(entry: Column, other: Column) -> Column:
    """Check whether two lexicon entries are considered spelling variants of the same word."""

    def has_label(field: str) -> Column:
        directions = ((entry, other), (other, entry))
        forward, backward = (
            F.array_contains(source[field], target["word"])
            for source, target in directions
        )
        return forward | backward

    is_first_shorter = F.length(entry["word"]) <= F.length(other["word"])
    shorter, longer = _order_pair(is_first_shorter, entry["word"], other["word"])
    shorter_freq, longer_freq = _order_pair(
        is_first_shorter, entry["uses"], other["uses"]
    )
    min_freq = F.least(entry["uses"], other["uses"])
    max_freq = F.greatest(entry["uses"], other["uses"])

    is_typo = ((min_freq - 1) * _USES_PER_REPEAT < max_freq) & (
        _is_mistyped(shorter, longer)
        | (
            (min_freq * _DOMINANCE_FACTOR <= max_freq)
            & _has_substitution(shorter, longer)
        )
    )
    is_much_shorter_or_rarer = (2 * F.length(shorter) < F.length(longer)) | (
        shorter_freq * _DOMINANCE_FACTOR <= longer_freq
    )
    is_non_word = ((shorter_freq - 1) * _USES_PER_REPEAT < longer_freq) | _has_no_vowel(
        shorter
    )
    is_abbreviated = (
        is_much_shorter_or_rarer & _is_truncation(shorter, longer)
    ) | _is_contraction(shorter, longer)
    is_likely_variant = is_typo | (is_non_word & is_abbreviated)
    return has_label("same_as") | (~has_label("differs_from") & is_likely_variant)


def _order_pair(
    is_in_order: Column, value: Column, other: Column
) -> tuple[Column, Column]:
    return F.when(is_in_order, value).otherwise(other), F.when(
        is_in_order, other
    ).otherwise(value)


def _is_mistyped(shorter: Column, longer: Column) -> Column:
    """Check for a single-letter insertion or deletion, or a transposition of two letters."""
    distance = F.levenshtein(shorter, longer, 2)
    length_diff = F.length(longer) - F.length(shorter)
    is_anagram = F.sort_array(F.split(shorter, "")) == F.sort_array(F.split(longer, ""))
    is_transposition = (
        (length_diff == 0) & (F.length(shorter) >= 3) & (distance == 2) & is_anagram
    )
    return is_transposition | (
        (length_diff == 1) & (F.length(shorter) >= 3) & (distance == 1)
    )


def _has_substitution(word: Column, other: Column) -> Column:
    """Check for a single-letter substitution.

    Excludes short words and first letters, where a substitution too often gives a different word.
    """
    has_valid_length = (F.length(word) == F.length(other)) & (F.length(word) >= 5)
    has_same_initial = F.substring(word, 1, 1) == F.substring(other, 1, 1)
    return has_valid_length & has_same_initial & (F.levenshtein(word, other, 1) == 1)


def _is_truncation(shorter: Column, longer: Column) -> Column:
    return F.length(shorter).between(3, F.length(longer) - 3) & longer.startswith(
        shorter
    )


def _is_contraction(shorter: Column, longer: Column) -> Column:
    """Check for omitted vowels. A word with no vowels may also omit one consonant, like "sgl"."""
    is_subsequence = F.levenshtein(shorter, longer) == F.length(longer) - F.length(
        shorter
    )
    skeleton_distance = F.levenshtein(
        consonant_skeleton(shorter), consonant_skeleton(longer), 1
    )
    consonants_match = (skeleton_distance == 0) | (
        (skeleton_distance == 1) & _has_no_vowel(shorter)
    )
    return (F.length(shorter) >= 3) & is_subsequence & consonants_match


def _has_no_vowel(word: Column) -> Column:
    return word.rlike("^[a-z&&[^aeiou]]+$")


def consonant_skeleton(word: Column) -> Column:
    """Remove vowels after the first letter, then collapse consecutive repeated letters."""
    return F.regexp_replace(
        F.regexp_replace(word, "(?<=.)[aeiouy]", ""), r"(.)\1+", "$1"
    )
