"""Licence scanning with a positional index of rare words, using only Spark SQL functions.

For each template, the index stores the few words that are rarest in the corpus and their positions
in the template. A word at document position p and template position q implies that the template
starts at p - q. Hits that agree on a start offset count towards a match, and each key phrase is
verified word for word at the hit for its rarest word. Each text is read and tokenized once, and
only hits are shuffled.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from linernotes.functions.lists import distinct_members
from linernotes.llm.columns import (
    ascii_lower,
    document_key,
    literal_table,
    matches,
    text_or_empty,
)
from linernotes.llm.license_templates import TEMPLATES, LicenseTemplate
from linernotes.session import unless_set
from linernotes.sources.scratch import stage

# Every non-alphanumeric ASCII character is a word separator. They are listed individually so that
# Java uses a lookup table, which is several times faster than testing a series of ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# A template's postings must fit in one bigint bitmask. These limits bound the broadcast index size.
_MAX_POSTINGS = 63
_MAX_TEMPLATES = 10_000

_POSTING_SCHEMA = (
    "word string, template int, label string, position int, bit long, n_postings int, "
    "required long, phrase array<string>, place_in_phrase int"
)


def _words(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _template_words(template: LicenseTemplate) -> list[str]:
    return _words(template.text or template.key_phrases[0])


def _build_postings(
    template: LicenseTemplate, doc_freq: Mapping[str, int], max_rare_words: int
) -> Iterator[dict]:
    """Yield one posting per key phrase, then one per rare word in the rest of the template."""
    words = _template_words(template)
    entries, phrase_words = [], set()
    for phrase in map(_words, template.key_phrases):
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not phrase or not starts:
            raise ValueError(f"a key phrase of {template.label} is not in its text")
        rarest_index = phrase.index(min(phrase, key=doc_freq.get))
        entries.append((starts[0] + rarest_index, phrase, rarest_index))
        phrase_words.update(phrase)
    other_words = sorted(
        dict.fromkeys(w for w in words if w not in phrase_words), key=doc_freq.get
    )
    rarer_half = other_words[: (len(other_words) + 1) // 2]
    entries += [(words.index(word), None, 0) for word in rarer_half[:max_rare_words]]
    if len(entries) > _MAX_POSTINGS:
        raise ValueError(
            f"{template.label} has over {_MAX_POSTINGS} key phrases and rare words"
        )
    for bit_index, (position, phrase, phrase_offset) in enumerate(entries):
        yield {
            "word": words[position],
            "label": template.label,
            "position": position,
            "bit": 1 << bit_index,
            "n_postings": len(entries),
            "required": (1 << len(template.key_phrases)) - 1,
            "phrase": phrase,
            "place_in_phrase": phrase_offset,
        }


def _get_prefilter_words(template: LicenseTemplate) -> list[str]:
    """Return the longest key phrase word, or else all template words. Every match contains one."""
    required_words = _words(" ".join(template.key_phrases))
    return (
        [max(required_words, key=len)] if required_words else _template_words(template)
    )


def _build_document_profiles(
    docs: DataFrame, templates: Sequence[LicenseTemplate], vocabulary: list[str]
) -> DataFrame:
    """Return each document's `n_words`, its `known` words from `vocabulary`, and its `outline`.

    The outline is the space-joined words, with out-of-vocabulary words left blank to preserve
    positions. It is null if the document contains none of the templates' prefilter words.
    """
    prefilter_words = sorted(
        {word for template in templates for word in _get_prefilter_words(template)}
    )
    words = matches(ascii_lower(text_or_empty()), WORD_PATTERN)
    known_or_null = transform(words, lambda word: when(word.isin(vocabulary), word))
    is_candidate = exists("known", lambda word: word.isin(prefilter_words))
    return (
        docs.select(document_key(), known_or_null.alias("words"))
        .withColumn("known", distinct_members("words"))
        .select(
            "document",
            size("words").cast("long").alias("n_words"),
            "known",
            when(is_candidate, array_join("words", " ", null_replacement="")).alias(
                "outline"
            ),
        )
    )


def _match_postings(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Join document words to the index, keeping key phrase hits only if the full phrase matches.

    Duplicate rows produce identical hits, which each task deduplicates before the shuffle.
    """
    # posexplode_outer stops Spark from splitting each outline again just to check if it is empty.
    exploded = docs.select("*", posexplode_outer("words").alias("place", "word"))
    start = col("place") - col("place_in_phrase")
    actual_phrase = when(start >= 0, F.slice("words", start + 1, array_size("phrase")))
    return (
        exploded.join(broadcast(index), "word")
        .filter(col("phrase").isNull() | (actual_phrase == col("phrase")))
        .withColumns(
            {"start": start.cast("long"), "origin": col("place") - col("position")}
        )
        .drop("words", "word", "phrase", "place", "position", "place_in_phrase")
        .distinct()
    )


def _intersect(hits: DataFrame, min_score: float, max_drift: int) -> DataFrame:
    """Return each document's `matches`: hits on a first key phrase with enough aligned hits."""
    drift_window = (
        Window.partitionBy("document", "template")
        .orderBy("origin")
        .rangeBetween(-max_drift, max_drift)
    )
    match = struct("start", "template", "label", "score")
    return (
        hits.withColumn("found", bit_or("bit").over(drift_window))
        .withColumn("score", bit_count("found") / col("n_postings"))
        .filter("bit = 1 AND found & required = required")
        .filter(col("score") >= min_score)
        .groupBy("document")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_rare_words: int = 12,
    min_score: float = 0.7,
    max_drift: int = 8,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and licence `matches` in order of appearance.

    A match has a `start` (the zero-based word offset of the first key phrase), a `template` index,
    a `label`, and a `score` (the fraction of the template's postings found within `max_drift` words
    of their expected position). Besides its key phrases, a template is indexed by up to
    `max_rare_words` words with the highest inverse document frequency in `docs`; ties go to the
    earlier word. Matches may overlap. A text without words has no matches, and rows with the same
    id and text are deduplicated.
    """
    if len(templates) > _MAX_TEMPLATES:
        raise ValueError(f"scan for at most {_MAX_TEMPLATES} templates at a time")
    vocabulary = sorted(
        {word for template in templates for word in _template_words(template)}
    )
    profiles = stage(_build_document_profiles(docs, templates, vocabulary))
    # At most one count per vocabulary word is collected to the driver.
    counts = profiles.select(explode("known").alias("word")).groupBy("word").count()
    doc_freq = dict.fromkeys(vocabulary, 0) | dict(counts.collect())
    postings = [
        posting | {"template": template_index}
        for template_index, template in enumerate(templates)
        for posting in _build_postings(template, doc_freq, max_rare_words)
    ]
    index = literal_table(docs.sparkSession, postings, _POSTING_SCHEMA)
    candidates = profiles.filter(col("outline").isNotNull())
    doc_words = candidates.select("document", split("outline", " ").alias("words"))
    # Outlines are small on disk, so one task would otherwise hold the hits of many input splits.
    partition_conf = {
        "spark.sql.files.minPartitionNum": str(max(1, len(profiles.inputFiles())))
    }
    with unless_set(docs.sparkSession, partition_conf):
        # Materialize matches so Spark knows their size and no task both aggregates and joins them.
        matches_df = stage(
            _intersect(_match_postings(doc_words, index), min_score, max_drift)
        )
    return (
        profiles.select("document", "n_words")
        .dropDuplicates(["document"])
        .join(matches_df, "document", "left")
        .select(
            "document.doc_id", "n_words", coalesce("matches", array()).alias("matches")
        )
    )
