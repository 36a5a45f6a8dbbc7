"""License detection with a positional inverted index of rare words, using only DataFrame functions.

Words are weighted by their inverse document frequency (IDF) across the templates, and each template
is indexed by its rarest words. Document words are looked up in that index. When two postings of a
template match at the expected relative offset, the template is aligned with the document at that
position. Its key phrases are then verified, and the score is the fraction of its term weight that
matches at the aligned positions.

The index grows with the templates, not with the corpus. Only aligned passages are shuffled.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.license_templates import TEMPLATES, LicenseTemplate
from dealwright.llm.tables import fingerprint, materialize_compressed
from dealwright.llm.text import extract_words
from dealwright.primitives.frames import attach

RARE_WORDS_PER_TEMPLATE = 6
MIN_SCORE = 0.5
# Key phrases may extend this many words beyond the aligned passage, to allow for insertions.
ALIGNMENT_TOLERANCE = 4


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches``, sorted by position, for each input row.

    Each match has a zero-based ``start`` word offset (negative if the text begins partway through
    the template), a ``template`` index, a ``label``, a ``score`` of at most 1 and a ``verbatim``
    flag. Every verbatim occurrence is found. Null or empty text has no words and no matches. Each
    row is matched on its own text, even if its id is null or duplicated.
    """
    template_terms = materialize_compressed(
        _weight_template_terms(docs.sparkSession, templates)
    )
    hits = materialize_compressed(
        _find_rare_word_hits(docs, _build_postings(template_terms))
    )
    alignments = hits.filter("template IS NOT NULL").select(
        "key", "template", "start", "passage"
    )
    matches = (
        _verify_alignments(
            alignments.distinct().join(F.broadcast(template_terms), "template")
        )
        .filter(F.col("score") >= min_score)
        .groupBy("key")
        .agg(
            *alias_columns(
                found="collect_list(struct(start, template, label, score, verbatim))"
            )
        )
    )
    doc_metadata = hits.filter("template IS NULL").select("doc_id", "key", "n_words")
    return attach(doc_metadata, materialize_compressed(matches), "key").select(
        "doc_id",
        "n_words",
        *alias_columns(matches="coalesce(sort_array(found), array())"),
    )


def _weight_template_terms(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return each template's ``key_phrases`` and ``terms`` (words with position and IDF weight)."""
    records = [
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    normalized_phrases = F.transform(
        "key_phrases", lambda phrase: F.array_join(extract_words(phrase), " ")
    )
    doc_frequency = F.size(F.collect_set("template").over(Window.partitionBy("word")))
    return (
        spark.createDataFrame(pa.Table.from_pylist(records))
        .select(
            "template",
            "label",
            normalized_phrases.alias("key_phrases"),
            F.posexplode(extract_words(F.col("text"))).alias("place", "word"),
        )
        .withColumn("weight", F.log1p(len(templates) / doc_frequency))
        .groupBy("template", "label", "key_phrases")
        .agg(
            *alias_columns(
                terms="sort_array(collect_list(struct(place, word, weight)))"
            )
        )
    )


def _build_postings(template_terms: DataFrame) -> DataFrame:
    """Index each template's rarest words, with the next one in text order as ``partner``."""
    by_rarity = "sort_array(transform(terms, t -> struct(-t.weight AS rank, t.place)))"
    rare_terms = f"transform(sort_array(slice({by_rarity}.place, 1, {RARE_WORDS_PER_TEMPLATE})), p -> terms[p])"
    term_columns = alias_columns(length="size(terms)", rare=rare_terms)
    posting = "struct(t.word, t.place, rare[(i + 1) % size(rare)] AS partner)"
    return template_terms.select("template", *term_columns).selectExpr(
        "template", "length", f"inline(transform(rare, (t, i) -> {posting}))"
    )


def _find_rare_word_hits(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per matching posting pair, plus one per document with a null ``template``."""
    # The prepended empty word matches no posting, so it produces the per-document row.
    occurrences = (
        docs.select(
            "doc_id",
            *alias_columns(key=fingerprint("text"), words=extract_words(F.col("text"))),
        )
        .selectExpr(
            "*", "posexplode_outer(array_prepend(words, '')) AS (number, token)"
        )
        .withColumn("at", F.col("number") - 1)
    )
    join_condition = F.expr(
        "token = word AND get(words, at - place + partner.place) = partner.word"
    )
    return (
        occurrences.join(F.broadcast(postings), join_condition, "left")
        .filter("at < 0 OR template IS NOT NULL")
        .withColumn("start", F.expr("at - place"))
        .withColumn("skipped", F.expr(f"greatest(start - {ALIGNMENT_TOLERANCE}, 0)"))
        .select(
            "doc_id",
            "key",
            "template",
            *alias_columns(
                n_words="bigint(size(words))",
                start="bigint(start)",
                passage=f"slice(words, skipped + 1, start + length + {ALIGNMENT_TOLERANCE} - skipped)",
            ),
        )
    )


def _verify_alignments(alignments: DataFrame) -> DataFrame:
    """Filter to alignments that contain all key phrases, and add ``score`` and ``verbatim``."""
    padded_passage = "concat(' ', array_join(passage, ' '), ' ')"
    matched_terms = f"filter(terms, t -> get(passage, int(least(start, {ALIGNMENT_TOLERANCE})) + t.place) = t.word)"
    weight_sum_sql = "aggregate({}, 0D, (total, t) -> total + t.weight)"
    return (
        alignments.filter(
            f"forall(key_phrases, p -> contains({padded_passage}, concat(' ', p, ' ')))"
        )
        .withColumn("in_place", F.expr(matched_terms))
        .withColumn(
            "score",
            F.expr(
                f"{weight_sum_sql.format('in_place')} / {weight_sum_sql.format('terms')}"
            ),
        )
        .withColumn("verbatim", F.expr("size(in_place) = size(terms)"))
    )
