"""Contact subject ranking and clustering. Operators enter subjects as free text, so one topic has many variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import get_current_inbound_calls
from ringledger.functions.calls import report_time
from ringledger.functions.ratios import ratio
from ringledger.functions.text import fold_case_and_spacing, words
from ringledger.functions.time import truncate_to_month
from ringledger.operators.joins import join_null_safe
from ringledger.operators.ranking import first_per_group, top_n_per_group
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.workspace import ScratchSpace, materialise

# Words eligible for spelling correction. Distinct short words often differ by one letter, and tokens
# with digits are codes, so both are matched exactly.
_CORRECTABLE_WORD_PATTERN = r"\A\p{L}{4,}\z"
# Common English and Russian suffixes, stripped during stemming so that inflected forms match.
_SUFFIX_PATTERN = r"(?<=\p{L}{4})(?:l?ations?|ing|ies|l?ed|es|e|y|(?<![su])s|ами|ов|ой|ом|[аеиоуыья])\z"
# Maximum distinct terms in a topic. Longer subjects are treated as free-text notes regardless of frequency.
_MAX_TOPIC_TERMS = 8
# A word is treated as a typo only if its candidate correction is at least this many times as frequent.
_TYPO_FREQUENCY_RATIO = 5


def compute_subject_mix(
    calls: DataFrame, places: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each tenant's most frequent inbound subjects per month, ignoring case and whitespace."""
    group_keys = ["tenant_name", "report_month"]
    # Pre-aggregate by raw subject so normalisation runs once per group rather than once per call.
    subject_counts = (
        get_current_inbound_calls(calls)
        .groupBy(
            "tenant_name",
            truncate_to_month(report_time(rules)).alias("report_month"),
            "custom1",
        )
        .count()
        .groupBy(*group_keys, fold_case_and_spacing("custom1").alias("subject"))
        .agg(F.sum("count").alias("calls"))
    )
    subject_counts = materialise(subject_counts).filter("subject <> ''")
    totals = subject_counts.groupBy(*group_keys).agg(F.sum("calls").alias("total"))
    top_subjects = top_n_per_group(
        subject_counts, group_keys, [F.desc("calls"), "subject"], places
    )
    return join_null_safe(top_subjects, totals, group_keys).select(
        *group_keys,
        "place",
        "subject",
        "calls",
        ratio("calls", "total").alias("subject_share"),
    )


def build_spelling_corrections(vocabulary: DataFrame) -> DataFrame:
    """Map each rare ``word`` to a much more frequent ``correction`` one typo away.

    Uses symmetric delete matching: two words match if deleting at most one letter from each makes
    them equal, which covers a single insertion, deletion, substitution or transposition. Each
    deletion variant maps to its most frequent word, which avoids pairwise comparison.
    """
    deletion_variants = vocabulary.filter(
        F.col("word").rlike(_CORRECTABLE_WORD_PATTERN)
    ).selectExpr(
        "word",
        "records",
        "explode(transform(sequence(0, length(word)), cut -> xxhash64(left(word, cut) || substr(word, cut + 2))))"
        " AS remainder",
    )
    most_frequent_words = deletion_variants.groupBy("remainder").agg(
        F.expr("max(struct(records, word)) AS twin")
    )
    return (
        deletion_variants.join(most_frequent_words, "remainder")
        .filter(f"twin.records >= {_TYPO_FREQUENCY_RATIO} * records")
        .groupBy("word")
        .agg(F.expr("max(twin).word AS correction"))
    )


def _with_terms(subject_counts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add ``terms`` (the subject's spell-corrected stems) and ``wording`` (a hash of the terms and their counts)."""
    # Key by hash to avoid copying the full subject text into every exploded word row.
    hashed_subjects = scratch.table(
        subject_counts.withColumn("digest", F.sha2("subject", 256))
    )
    subject_words = hashed_subjects.select(
        "digest", "records", F.explode(words("subject")).alias("word")
    )
    subject_words = scratch.table(
        subject_words.groupBy("digest", "records", "word").count()
    )
    corrections = build_spelling_corrections(
        subject_words.groupBy("word").agg(F.sum("records").alias("records"))
    )
    term_counts = (
        subject_words.join(scratch.table(corrections), "word", "left")
        .groupBy(
            "digest",
            F.regexp_replace(
                F.coalesce("correction", "word"), _SUFFIX_PATTERN, ""
            ).alias("term"),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("term", "count"))).alias("counts"))
    )
    wording = F.coalesce(F.sha2(F.to_json("counts"), 256), "digest").alias("wording")
    terms = F.col("counts.term").alias("terms")
    return hashed_subjects.join(term_counts, "digest", "left").select(
        "subject", "records", wording, terms
    )


def _find_subset_pairs(
    subsets: DataFrame, supersets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return (``inner``, ``outer``) wording pairs where the inner terms are a subset of the outer terms.

    To limit candidate pairs, each wording in ``subsets`` is joined to ``supersets`` only on its rarest term.
    """
    postings = supersets.select(
        F.col("wording").alias("outer"), F.explode("terms").alias("term")
    )
    doc_frequencies = scratch.table(postings.groupBy("term").count())
    subset_terms = subsets.select(
        F.col("wording").alias("inner"), "terms", F.explode("terms").alias("term")
    )
    rarest_terms = scratch.table(
        first_per_group(
            subset_terms.join(doc_frequencies, "term", "left"),
            ["inner"],
            ["count", "term"],
        )
    )
    candidates = rarest_terms.join(postings, "term").join(
        supersets.selectExpr("wording AS outer", "terms AS present"), "outer"
    )
    return candidates.filter("size(array_except(terms, present)) = 0").select(
        "inner", "outer"
    )


def _match_topics(
    non_topics: DataFrame, topics: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Match each non-topic ``wording`` to the ``topic`` it mentions or abridges, if any, and record the ``relation``."""
    topic_lookup = topics.selectExpr(
        "wording AS topic_wording", "label AS topic", "records", "terms AS topic_terms"
    )
    mentions = (
        _find_subset_pairs(topics, non_topics, scratch)
        .toDF("topic_wording", "wording")
        .join(topic_lookup, "topic_wording")
    )
    mentions = first_per_group(
        mentions,
        ["wording"],
        [F.size("topic_terms").desc(), F.desc("records"), "topic"],
    )

    # Weight by inverse document frequency: terms shared by many topics are less discriminative.
    term_weights = (
        topics.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.expr("1 / count(*) AS weight"))
    )
    abridged_matches = (
        _find_subset_pairs(
            non_topics.filter(F.size("terms") < _MAX_TOPIC_TERMS), topics, scratch
        )
        .toDF("wording", "topic_wording")
        .join(non_topics.select("wording", "terms"), "wording")
        .join(
            topic_lookup.withColumn("term", F.explode("topic_terms")), "topic_wording"
        )
        .join(scratch.table(term_weights), "term")
        .groupBy("wording", "topic")
        .agg(
            F.expr(
                "sum(IF(array_contains(terms, term), weight, 0)) / sum(weight) AS share"
            )
        )
        .groupBy("wording")
        .agg(
            F.max("topic").alias("topic"),
            F.expr("count(*) = 1 AND round(max(share), 9) > 0.5 AS is_clear"),
        )
        .filter("is_clear")
    )
    all_matches = mentions.select(
        "wording", "topic", F.lit("mention").alias("relation")
    ).union(abridged_matches.select("wording", "topic", F.lit("abridged")))
    return first_per_group(all_matches, ["wording"], [F.desc("relation")])


def group_subjects(subjects: DataFrame, min_topic_records: int = 10) -> DataFrame:
    """Cluster equivalent ``custom1`` values using only the values and their frequencies.

    Subjects share a wording if they match after normalising case, punctuation, word order, suffixes
    and typos. A short wording with at least ``min_topic_records`` records is a topic. Any other
    wording is assigned to the most specific topic whose terms it fully contains. Failing that, it is
    assigned to the topic that contains all of its terms, provided there is exactly one and those
    terms make up more than half of that topic's weight. Otherwise it forms its own group.
    Subjects with no words in common never affect each other, regardless of data volume.

    Returns:
        One row per ``subject`` with its ``records`` count, its ``subject_group`` (the group's most frequent
        spelling) and its ``relation`` to that group: 'canonical', 'variant', 'mention' or 'abridged'.
    """
    subject_counts = (
        subjects.filter("custom1 IS NOT NULL")
        .groupBy("custom1")
        .count()
        .toDF("subject", "records")
    )
    with ScratchSpace(subjects.sparkSession) as scratch:
        subject_terms = scratch.table(_with_terms(subject_counts, scratch))
        wordings = scratch.table(
            subject_terms.groupBy("wording").agg(
                F.any_value("terms").alias("terms"),
                F.sum("records").alias("records"),
                F.expr("min(struct(-records AS fewer, subject)).subject AS label"),
            )
        )
        is_topic = (F.col("records") >= min_topic_records) & (
            F.size("terms") <= _MAX_TOPIC_TERMS
        )
        topic_matches = _match_topics(
            wordings.filter(~is_topic), wordings.filter(is_topic), scratch
        )
        labelled_subjects = subject_terms.join(
            wordings.select("wording", "label").join(topic_matches, "wording", "left"),
            "wording",
        )
        relation_expr = "coalesce(relation, IF(subject = label, 'canonical', 'variant')) AS relation"
        group_expr = "coalesce(topic, label) AS subject_group"
        return materialise(
            labelled_subjects.selectExpr(
                "subject", "records", group_expr, relation_expr
            )
        )
