"""Recognise licences by their sentences (German, Manabe and Inoue 2010), with built-in functions.

A text is split into sentences, and those with a legal keyword are normalised and looked up among
the known licence sentences. That leaves a short sequence of identifiers, on which ordered rules
decide. Each document is scanned where it is read, and nothing is shuffled.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.corpus import select_texts
from pricelens.llm.license_catalog import default_catalog
from pricelens.llm.license_rules import GAP, TERMS, Catalog, Rule

NO_TERMS = "none"
# Stands for a sentence with a legal keyword that the catalogue doesn't know.
UNKNOWN_SENTENCE = "unknown"

# A closing mark before white space, except in "v. 2", or an empty line. Licences are wrapped at
# any word, so a single line break ends nothing.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r*#/;%]*\n|:[ \t\r]*\n"
# How SPDX, package metadata and plain files label a licence, up to where its name begins.
_TAG = (
    r"(?:spdx-license-identifier|license-expression|(?:classifier: )?licen[cs]es?)[\"'*_ \t]*+[:=]"
    r"(?:: osi approved ::| *\{ *text *=)?"
)
# Rules out the number of a trader's or a vehicle's licence, such as "12345" or "No. 12-3456".
_NOT_A_NUMBER = r"(?![a-z]{0,2}+(?=[^a-z\n]*+$).*?\d{4})"
# A line such as "License: MIT" or "@license MIT", or the one after a heading "# License". Its value
# is read as a sentence of its own, and once more as the start of one that goes on in the next line.
_TAG_LINE = rf"(?m)^(?:[^\w\n]*+(?:{_TAG}|(?<=@)license )|#++ licen[cs]e$)\s*+(?d:{_NOT_A_NUMBER})(.++)"
_TAG_REPLACEMENT = "\n\nspdx license identifier $1\n\n$1"
# A line such as "/*! tiny v1.2 | MIT License */", which unlike a table's row begins with a comment
# or a version. Its field about the licence is read as a sentence of its own.
_BANNER = (
    r"(?md)^(?=[^|\n]*+\|)(?=[^|\n]*?(?:/\*|\bv\d++\.\d))"
    r"((?:[^|\n]*+\|){1,4}?)(?=[^|\n]*?licen[cs])([^|\n]*+)"
)
_BANNER_REPLACEMENT = "$1\n\n$2\n\n"


def scan_licenses(docs: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """What each row's whole text says about its licence.

    Returns ``doc_id``; ``licenses``, distinct and in the order of the text; ``terms``, the
    strictest kind among them; and as evidence the ``sentence_ids`` that the rules saw. An unknown
    legal sentence amid a short licence breaks its rule, as it may be an added condition.

    A null or empty text has no licences, and the terms ``none``. Identifiers that match at the same
    place come in the catalogue's order. Rows with a null or repeated ID are scanned like any other.
    An empty table gives no rows. Other columns are ignored.
    """
    catalog = catalog or default_catalog()
    # A keyword may be wrapped over lines, so raw text is sifted by its longest single word.
    hints = sorted({max(keyword.split(), key=len) for keyword in catalog.keywords})
    unfolded = F.regexp_replace("text", _BANNER, _BANNER_REPLACEMENT)
    split = F.split(
        F.regexp_replace(unfolded, _TAG_LINE, _TAG_REPLACEMENT), _SENTENCE_END
    )
    sifted = F.filter(split, lambda raw: _contains_any(raw, hints))
    normalized = F.transform(sifted, _normalize)
    legal = F.filter(
        normalized, lambda sentence: _contains_any(sentence, catalog.keywords)
    )
    sentences = F.transform(legal, lambda sentence: _extract_notices(sentence, catalog))
    may_be_legal = _contains_any(F.col("text"), hints)
    identifiers = F.flatten(
        F.transform(sentences, lambda sentence: _match_sentence_ids(sentence, catalog))
    )
    ranks = {rule.license: TERMS.index(rule.terms) for rule in catalog.rules}
    rank_of = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    strictest = F.array_max(F.transform("licenses", lambda name: rank_of[name]))
    nothing = F.array().cast("array<string>")
    return (
        select_texts(docs)
        .withColumn("text", F.lower("text"))
        .withColumn(
            "sentence_ids", F.when(may_be_legal, identifiers).otherwise(nothing)
        )
        .withColumn(
            "licenses",
            F.when(F.size("sentence_ids") > 0, _apply_rules(catalog)).otherwise(
                nothing
            ),
        )
        .withColumn(
            "terms", F.coalesce(F.get(F.lit(list(TERMS)), strictest), F.lit(NO_TERMS))
        )
        .select("doc_id", "licenses", "terms", "sentence_ids")
    )


def _contains_any(text: Column, words: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, words))


def _normalize(sentence: Column) -> Column:
    """Spell out "n't" and "2.0+", and drop punctuation, line breaks and the British spelling."""
    sentence = F.regexp_replace(sentence, r"n['’]t\b|(?<=\bcan)not\b", " not")
    sentence = F.regexp_replace(sentence, r"(?<=\d)\+", " or later")
    words = F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _extract_notices(sentence: Column, catalog: Catalog) -> Column:
    """A sentence's ``words``, the place of its first notice, and a line for what each names."""
    notice = F.lit(catalog.notice)
    return F.struct(
        sentence.alias("words"),
        F.regexp_instr(sentence, notice).alias("notice_at"),
        F.array_join(F.regexp_extract_all(sentence, notice), "\n").alias("named"),
    )


def _match_sentence_ids(sentence: Column, catalog: Catalog) -> Column:
    """A sentence's identifiers in its own order. There are several if it lacks a full stop."""

    def place(text: Column, pattern: str) -> Column:
        return F.regexp_instr(text, F.lit(rf"(?m)\b(?:{pattern})\b"))

    words, notice_at, named = (
        sentence[part] for part in ("words", "notice_at", "named")
    )
    places = F.array(
        *(F.when(place(named, name) > 0, notice_at) for name in catalog.names.values()),
        *(place(words, pattern) for pattern in catalog.sentences.values()),
    )
    numbered = F.transform(
        places, lambda at, number: F.struct(at.alias("at"), number.alias("no"))
    )
    found = F.sort_array(F.filter(numbered, lambda match: match["at"] > 0))
    identifiers = F.lit([*catalog.names, *catalog.sentences])
    names = F.transform(found, lambda match: F.get(identifiers, match["no"]))
    # Folding over a single element evaluates ``names`` once, where ``when`` would do it twice.
    return F.aggregate(
        F.array(names),
        F.array(F.lit(UNKNOWN_SENTENCE)).cast("array<string>"),
        lambda unknown, known: F.when(F.size(known) > 0, known).otherwise(unknown),
    )


def _apply_rules(catalog: Catalog) -> Column:
    """Write ``sentence_ids`` as ``<a><b>``, and let each rule turn its matches into ``[name]``.

    A sentence that begins a licence is written ``<!a>``, so that no gap reaches over it.
    """

    def tag(name: Column) -> Column:
        opening = F.when(name.isin(sorted(catalog.openings)), "<!").otherwise("<")
        return F.concat(opening, name, F.lit(">"))

    def apply(sequence: Column, rule: Column) -> Column:
        is_too_late = rule["last_resort"] & sequence.contains("[")
        applies = sequence.contains(rule["needed"]) & ~is_too_late
        replaced = F.regexp_replace(sequence, rule["pattern"], rule["result"])
        return F.when(applies, replaced).otherwise(sequence)

    tags = F.array_join(F.transform("sentence_ids", tag), "")
    decided = F.aggregate(F.array(*map(_rule_to_struct, catalog.rules)), tags, apply)
    return F.array_distinct(F.regexp_extract_all(decided, F.lit(r"\[(.*?)\]")))


def _rule_to_struct(rule: Rule) -> Column:
    def pattern(step: str) -> str:
        if step == GAP:
            return r"[^!\[]*?"
        return (
            rf"(?:<!?\Q{step[:-1]}\E>)?" if step.endswith("?") else rf"<!?\Q{step}\E>"
        )

    # A gap ends at the first place where the rule can go on, and is never tried longer.
    stretches = "".join(
        (")(?>" if step == GAP else "") + pattern(step) for step in rule.sentences
    )
    return F.struct(
        F.lit(f"{rule.needed[0]}>").alias("needed"),
        F.lit(f"(?>{stretches})").alias("pattern"),
        F.lit(f"[{rule.license}]").alias("result"),
        F.lit(rule.last_resort).alias("last_resort"),
    )
