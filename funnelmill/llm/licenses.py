"""Detect licences by sentence matching (based on German, Manabe and Inoue, 2010).

Text is split into sentences, and each is normalised and labelled with the id of the pattern it matches. Rules then
map sequences of sentence ids to licences. The scan uses only row-level expressions, so it needs no shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from funnelmill.functions.arrays import evaluate_once
from funnelmill.llm.frames import pack_columns, unpack_columns
from funnelmill.llm.license_rules import (
    AUXILIARY_PATTERNS,
    GRANT_PATTERN,
    KEY_PHRASES_PATTERN,
    LEGAL_WORDS,
    LISTED_NOTICE_PATTERNS,
    NOTICE_PATTERNS,
    OPENING_WORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
    LICENSES_BY_CATEGORY,
)
from funnelmill.scaling.frames import with_column_evaluated_once

# Fallback ids for unrecognised sentences with and without a legal keyword, respectively.
UNKNOWN, _PROSE = "unknown", "prose"

# A sentence ends at terminal punctuation, at a line without words, or before a line that starts like a notice.
_SENTENCE_END_PATTERN = (
    rf"""[.!?]["')]?\s|\n[^\p{{L}}\p{{N}}\n]*+(?:\n|(?={"|".join(OPENING_WORDS)}))"""
)
# Captures a notice's granted licences, from the first licence name up to a negation or the end of the sentence.
_GRANTED_LICENSES_PATTERN = (
    rf"\b{GRANT_PATTERN}(?=(?:{'|'.join(NOTICE_PATTERNS.values())})\b)(.*?)(?: not |$)"
)
# In raw text, line breaks and comment markers may separate the words of a phrase.
_RAW_KEY_PHRASES_PATTERN = KEY_PHRASES_PATTERN.replace(" ", r"[^\p{L}\p{N}]++")


def _has_legal_word(text: Column) -> Column:
    keywords = lit(list(LEGAL_WORDS))
    return evaluate_once(
        lower(text),
        lambda lower_text: exists(keywords, lambda word: lower_text.contains(word)),
    )


def _is_legal_text_candidate(text: Column) -> Column:
    return _has_legal_word(text) | lower(text).rlike(_RAW_KEY_PHRASES_PATTERN)


def _normalise_sentence(sentence: Column) -> Column:
    """Lower-case a sentence, collapse punctuation and whitespace to single spaces, and standardise spellings."""
    expanded = regexp_replace(lower(sentence), r"(?<=\d)\+", " or later ")
    cleaned = trim(regexp_replace(expanded, r"[^\p{L}\p{N}©]+", " "))
    return reduce(
        lambda text, replacement: regexp_replace(text, *replacement),
        SPELLING_REPLACEMENTS.items(),
        cleaned,
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return an array with the sentence's id, or with one id per granted licence if the sentence is a notice."""

    def match_patterns(text: Column, patterns: dict[str, str]) -> list[Column]:
        return [
            when(text.rlike(rf"\b(?:{pattern})\b"), sentence_id)
            for sentence_id, pattern in patterns.items()
        ]

    def match_notices(grant_text: Column) -> Column:
        return when(
            grant_text != "",
            concat_ws(" ", *match_patterns(grant_text, LISTED_NOTICE_PATTERNS)),
        )

    def classify_normalised(text: Column) -> Column:
        def relabel_prose(sentence_id: Column) -> Column:
            """Relabel false positives such as "subject to change" or "not available under load" as prose."""
            is_prose = (
                sentence_id.isin(UNKNOWN, "denial")
                & ~_has_legal_word(sentence)
                & ~text.rlike(_GRANTED_LICENSES_PATTERN)
            )
            return when(is_prose, _PROSE).otherwise(sentence_id)

        notice_ids = evaluate_once(
            regexp_extract(text, _GRANTED_LICENSES_PATTERN, 1), match_notices
        )
        first_match = coalesce(
            *match_patterns(text, SENTENCE_PATTERNS),
            notice_ids,
            *match_patterns(text, AUXILIARY_PATTERNS),
            lit(UNKNOWN),
        )
        return split(evaluate_once(first_match, relabel_prose), " ")

    return when(
        _is_legal_text_candidate(sentence),
        evaluate_once(_normalise_sentence(sentence), classify_normalised),
    ).otherwise(lit([_PROSE]))


def _extract_sentence_ids(text: Column) -> Column:
    """Split text into sentences and return their ids, skipping fragments without letters, such as clause numbers."""
    fragments = split(
        when(_is_legal_text_candidate(text), text).otherwise(""), _SENTENCE_END_PATTERN
    )
    return flatten(
        transform(
            F.filter(fragments, lambda fragment: fragment.rlike(r"\p{L}")),
            _classify_sentence,
        )
    )


def _rule_pattern(sequence: str) -> str:
    return "".join(
        f"(?:<{token[:-1]}>)?" if token.endswith("?") else f"<{token}>"
        for token in sequence.split()
    )


def _match_licenses(sentence_ids: Column) -> Column:
    """Apply the rules in order and return the matched licences. Each rule consumes the sentences it matches."""

    def make_state(remaining: Column, licenses: Column) -> Column:
        return struct(remaining.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        next_state = make_state(
            regexp_replace(acc["rest"], rule[1], lit("<>")),
            array_append(acc["found"], rule[0]),
        )
        return when(regexp_like(acc["rest"], rule[1]), next_state).otherwise(acc)

    rules = lit([[name, _rule_pattern(sequence)] for name, sequence in LICENSE_RULES])
    empty_array = array().cast("array<string>")
    initial_state = make_state(
        concat(lit("<"), array_join(sentence_ids, "><"), lit(">")), empty_array
    )
    licenses = array_distinct(aggregate(rules, initial_state, apply_rule)["found"])
    return when(size(sentence_ids) > 0, licenses).otherwise(empty_array)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` and ``terms`` columns to the documents.

    ``sentence_ids`` identifies the legal sentences in text order, and ``licenses`` lists the matched licences in rule
    order. ``terms`` is their most restrictive category, ``unknown`` if there are legal sentences but no rule matches,
    or ``none`` otherwise. Null and empty texts yield empty arrays and ``none``. Rows are processed independently.

    A notice that names several licences yields all of them, even if it offers a choice between them.
    """
    df = with_column_evaluated_once(
        pack_columns(docs), "sentence_ids", _extract_sentence_ids(col("row.text"))
    )
    df = with_column_evaluated_once(
        df, "licenses", _match_licenses(col("sentence_ids"))
    )
    df = df.withColumn("sentence_ids", array_remove("sentence_ids", _PROSE))
    categories = (
        when(arrays_overlap("licenses", lit(list(names))), category)
        for category, names in LICENSES_BY_CATEGORY.items()
    )
    terms = coalesce(*categories, when(size("sentence_ids") > 0, UNKNOWN), lit("none"))
    return unpack_columns(
        df.withColumn("terms", terms), "sentence_ids", "licenses", "terms"
    )
