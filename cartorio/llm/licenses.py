"""License detection using the Dice coefficient of word bigrams, implemented with built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exists,
    explode,
    explode_outer,
    floor,
    greatest,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartorio.llm.corpus import get_document_texts, text_or_empty
from cartorio.llm.license_templates import STANDARD_TEMPLATES
from cartorio.operators.joins import broadcast_if_small
from cartorio.sources.tables import literal_table
from cartorio.storage import materialize
from cartorio.tuning import filter_in_place

# Paragraph, line and sentence delimiters.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"\n|[.!?] ")

# Tolerance that prevents floating-point error from tightening a size bound.
_EPSILON = 1e-9

# Maximum number of probe bigrams inlined into the query plan to prefilter documents.
MAX_SCREEN_PROBES = 20_000


def _with_words(passages: DataFrame) -> DataFrame:
    return passages.withColumn(
        "words", regexp_extract_all("text", lit(r"[\p{L}\p{N}]+"), 0)
    )


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _word_bigrams(combine: Callable[[Column, Column], Column]) -> Column:
    """Apply ``combine`` to each pair of adjacent elements in the ``words`` column."""
    words = col("words")
    return transform(
        F.slice(words, 2, F.size(words)),
        lambda next_word, i: combine(words[i], next_word),
    )


def _distinct_bigrams(combine: Callable[[Column, Column], Column]) -> Column:
    return array_distinct(_word_bigrams(combine))


def _dice_coefficient() -> Column:
    return (
        2
        * F.size(array_intersect("found", "wanted"))
        / (F.size("found") + F.size("wanted"))
    )


def _build_template_index(
    templates: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the template index (word counts and bigram hashes) and the probe bigrams with passage size bounds.

    Length filter: a passage of p bigrams can reach a Dice coefficient t against a template of q bigrams only if both
    p and their overlap are at least q t / (2 - t), and p is at most q (2 - t) / t.

    Prefix filter: a matching passage misses at most q - min_size of the template's bigrams, so it must contain one of
    any q - min_size + 1 of them. The longest bigrams are used as these *probes* because they are rare in prose.
    """
    normalized = templates.dropna(subset="license").select(
        "license", _normalize_text(text_or_empty()).alias("text")
    )
    bigrams = _distinct_bigrams(
        lambda left, right: struct(
            -F.length(concat(left, right)), xxhash64(left, right).alias("hash")
        )
    )
    template_index = materialize(
        _with_words(normalized.distinct()).select(
            xxhash64("license", "text").alias("template"),
            "license",
            F.size("words").alias("length"),
            sort_array(bigrams)["hash"].alias("wanted"),
        )
    )
    size = F.size("wanted")
    ratio = threshold / (2 - threshold)
    min_size = ceil(size * ratio - _EPSILON).cast("int")
    max_size = floor(size / ratio + _EPSILON)
    probes = explode(F.slice("wanted", 1, size - min_size + 1))
    return template_index, template_index.select(
        "template",
        "length",
        min_size.alias("least"),
        max_size.alias("most"),
        probes.alias("bigram"),
    )


def _prefilter_texts(texts: DataFrame, probes: DataFrame) -> DataFrame:
    """Drop texts that contain no probe bigram. The filter is skipped if there are too many probes to inline.

    Every bigram of a passage also occurs in the full text, so a text without a probe cannot match.
    """
    probe_hashes = [
        row.bigram
        for row in probes.select("bigram").distinct().take(MAX_SCREEN_PROBES + 1)
    ]
    if len(probe_hashes) > MAX_SCREEN_PROBES:
        return texts
    probe_mask = _word_bigrams(
        lambda left, right: xxhash64(left, right).isin(probe_hashes)
    )
    return filter_in_place(_with_words(texts), array_contains(probe_mask, True)).drop(
        "words"
    )


def _match_passages(
    docs: DataFrame, template_index: DataFrame, probes: DataFrame, threshold: float
) -> DataFrame:
    """Return (doc_id, license, dice) of the best template for each distinct passage that meets ``threshold``."""
    passage_texts = array_distinct(
        concat(
            array("text"), *(split("text", pattern) for pattern in _PASSAGE_DELIMITERS)
        )
    )
    passages = _with_words(docs.select("doc_id", explode(passage_texts).alias("text")))
    passages = passages.select("doc_id", _distinct_bigrams(xxhash64).alias("found"))
    # Use explode_outer: with explode, the optimizer adds an empty-array filter that recomputes the bigrams.
    probe_hits = passages.withColumn("bigram", explode_outer("found")).join(
        broadcast_if_small(probes), "bigram"
    )
    candidates = probe_hits.filter(F.size("found").between(col("least"), col("most")))
    candidates = (
        candidates.select("doc_id", "found", "template")
        .distinct()
        .join(broadcast_if_small(template_index), "template")
    )
    scored = candidates.select(
        "doc_id",
        xxhash64("found").alias("passage"),
        "license",
        _dice_coefficient().alias("dice"),
    )
    match_rank = row_number().over(
        Window.partitionBy("doc_id", "passage").orderBy(desc("dice"), "license")
    )
    ranked = scored.filter(col("dice") >= threshold).withColumn("rank", match_rank)
    return ranked.filter(col("rank") == 1).select("doc_id", "license", "dice")


def _match_windows(
    docs: DataFrame, template_index: DataFrame, probes: DataFrame, threshold: float
) -> DataFrame:
    """Return (doc_id, start, end, license, dice) for each sliding word window that meets ``threshold``.

    Windows have the same word count as the template, and a shorter text is a single window. Every matching window
    contains a probe and is scored only once, for the first probe it contains.
    """
    texts = _with_words(docs).select("doc_id", _word_bigrams(xxhash64).alias("pairs"))
    bigrams = texts.select("doc_id", (F.size("pairs") + 1).alias("n_words"), "pairs")
    bigrams = bigrams.select(
        "doc_id", "n_words", posexplode_outer("pairs").alias("place", "bigram")
    )
    probe_hits = bigrams.join(broadcast_if_small(probes), "bigram")

    position = col("place")
    length = col("length")
    first_start = col("first")
    prev_position = lag("place", default=-1).over(
        Window.partitionBy("doc_id", "template").orderBy("place")
    )
    last_start = least(position, greatest(col("n_words") - length, lit(0)))
    start_ranges = probe_hits.withColumn(
        "first", greatest(prev_position + 1, position - length + 2)
    ).withColumn("shifts", last_start - first_start)
    spans = texts.join(start_ranges.filter(col("shifts") >= 0), "doc_id")
    spans = spans.withColumn(
        "pairs", F.slice("pairs", first_start + 1, col("shifts") + length - 1)
    )
    spans = spans.join(broadcast_if_small(template_index.drop("length")), "template")

    has_min_overlap = F.size(array_intersect("pairs", "wanted")) >= col("least")
    windows = spans.withColumn(
        "shift", explode(when(has_min_overlap, sequence(lit(0), "shifts")))
    )
    windows = windows.withColumn(
        "found", array_distinct(F.slice("pairs", col("shift") + 1, length - 1))
    )
    start = first_start + col("shift")
    end = least(start + length, "n_words")
    scored = windows.select(
        "doc_id",
        start.alias("start"),
        end.alias("end"),
        "license",
        _dice_coefficient().alias("dice"),
    )
    return filter_in_place(scored, col("dice") >= threshold)


def _suppress_overlapping_matches(matches: DataFrame, max_length: int) -> DataFrame:
    """Drop windows that are more than half covered by a better match, and return (doc_id, license, dice).

    Related licenses differ by only a few words, so the text of one would otherwise match all of them.
    """
    start, end = col("start"), col("end")
    ranked = matches.withColumn("rank", struct(-col("dice"), start - end, "license"))
    nearby_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rangeBetween(-max_length, max_length)
    )

    def is_suppressed_by(other: Column) -> Column:
        overlap = least(end, other["end"]) - greatest(start, other["start"])
        return (other["rank"] < col("rank")) & (2 * overlap > end - start)

    with_nearby = ranked.withColumn(
        "rivals", collect_list(struct("start", "end", "rank")).over(nearby_window)
    )
    return with_nearby.filter(~exists("rivals", is_suppressed_by)).select(
        "doc_id", "license", "dice"
    )


def find_license_matches(
    texts: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return (doc_id, license, dice) of the best template for each passage or word window that meets ``threshold``."""
    template_index, probes = _build_template_index(templates, threshold)
    candidate_docs = materialize(
        _prefilter_texts(
            texts.select("doc_id", _normalize_text(col("text")).alias("text")), probes
        )
    )
    max_length = template_index.agg(F.max("length")).first()[0] or 0
    window_matches = _suppress_overlapping_matches(
        _match_windows(candidate_docs, template_index, probes, threshold), max_length
    )
    return _match_passages(
        candidate_docs, template_index, probes, threshold
    ).unionByName(window_matches)


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8
) -> DataFrame:
    """Match each document's full text, paragraphs, lines and sentences against the license ``templates``.

    Texts are tokenized into lowercase alphanumeric words and compared as sets of word bigrams. ``templates`` has the
    columns (license, text) and defaults to ``STANDARD_TEMPLATES``. Returns (doc_id, license, dice, licenses) for
    every document: its best match and the sorted names of all licenses detected in it.

    Each template is also compared with a sliding window of the same word count, which detects licenses that span
    paragraphs or are embedded in a sentence. A window is suppressed if more than half of it is covered by a window
    with a higher score, or by a longer window with the same score.

    Documents are selected by ``get_document_texts``. Those without a match, including empty ones, get nulls and an
    empty list. Ties are broken by ascending license name. Templates with no name or no bigrams never match, duplicate
    templates count once, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    if templates is None:
        templates = literal_table(
            docs.sparkSession, STANDARD_TEMPLATES, "license string, text string"
        )
    texts = get_document_texts(docs)
    doc_matches = (
        find_license_matches(texts, templates, threshold)
        .groupBy("doc_id")
        .agg(
            F.min(struct(-col("dice"), "license"))["license"].alias("license"),
            F.max("dice").alias("dice"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    scanned = texts.select("doc_id").join(doc_matches, "doc_id", "left")
    return scanned.withColumn("licenses", coalesce("licenses", array()))
