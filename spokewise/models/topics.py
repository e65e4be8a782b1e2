"""Topic extraction from ride comments.

Tagged comments serve as labelled data for word-topic associations: 'saddle' and 'sinking' co-occur with the tag
'seat', while 'honestly' and 'thanks' are equally common across tags and so carry no weight. Each clause of each
comment, tagged or not, is then assigned its highest-scoring topic, so a comment about two issues has two topics.

Topics that no tag covers are discovered from the unassigned comments and named after their most frequent
distinctive word. Every step is an aggregation or a join over all words, and topics are identified by name,
so results are deterministic across runs.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.labels import NULL_TEXT
from spokewise.functions.measures import grade_or_null, safe_divide
from spokewise.functions.parsing import NULL_VALUES
from spokewise.functions.periods import floor_period
from spokewise.operators.joins import join_null_safe, scalar_aggregate
from spokewise.operators.ranking import first_per_key
from spokewise.operators.reshape import union_by_name
from spokewise.operators.windows import group_total
from spokewise.reports.satisfaction import parse_selected_tags
from spokewise.session import stash

WORD_PATTERN = r"\p{L}[\p{L}']+"
CLAUSE_DELIMITER_PATTERN = r"[.,;:!?\n]+| - |\b(?:and|but|also|then)\b"
TOP_TERM_COUNT = 5
# Minimum total word evidence to assign a topic to a clause; a word that always co-occurs with a tag contributes 1.
MIN_EVIDENCE = 0.5
# A word is distinctive if at least this share of the comments containing it have no topic.
DISTINCTIVE_WORD_SHARE = 0.8
# Additive smoothing: a pseudo-count of untagged comments added for every word, to down-weight rare words.
EVIDENCE_SMOOTHING = 2


def feedback_topics(feedback: DataFrame) -> DataFrame:
    """Count comments per home market, month and ``topic``, with the topic's top ``terms`` and the mean grade.

    Every comment with a non-stop word is counted once per topic. A comment that shares no informative word
    with others has a null topic. ``mention_share`` is the topic's share of all mentions in its market and month.
    """
    group_keys = ["market", "feedback_month"]
    mentions = stash(
        assign_comment_topics(
            feedback.withColumn(
                "feedback_month", floor_period("feedback_date", "month")
            )
        )
    )
    counts = (
        mentions.groupBy(*group_keys, "topic")
        .agg(F.count("*").alias("comments"), F.avg(grade_or_null()).alias("mean_grade"))
        .withColumn(
            "mention_share",
            safe_divide("comments", group_total("comments", group_keys)),
        )
    )
    with_terms = counts.join(_get_top_terms(mentions), "topic", "left")
    return with_terms.select(
        *group_keys, "topic", "terms", "comments", "mean_grade", "mention_share"
    )


def assign_comment_topics(feedback: DataFrame) -> DataFrame:
    """Return one row per commented rating and ``topic``, replacing the text with the topic's supporting ``words``."""
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))

    def tokenize(clause: Column) -> Column:
        return F.array_except(
            F.regexp_extract_all(clause, F.lit(WORD_PATTERN), 0), stop_words
        )

    comments = stash(
        feedback.filter(~F.trim("feedback_comment").isin(NULL_TEXT, *NULL_VALUES))
        .withColumn(
            "clauses", F.split(F.lower("feedback_comment"), CLAUSE_DELIMITER_PATTERN)
        )
        .withColumn("clauses", F.array_distinct(F.transform("clauses", tokenize)))
        .withColumn("comment_no", F.monotonically_increasing_id())
        .filter(F.size(F.flatten("clauses")) > 0)
        .drop("feedback_comment")
    )
    exploded_word = F.explode(F.array_distinct(F.flatten("clauses")))
    words = comments.select(
        "comment_no", "feedback_options", exploded_word.alias("word")
    )
    tag_topics = stash(
        _assign_clause_topics(comments, _compute_tag_evidence(comments, words))
    )
    all_topics = union_by_name(tag_topics, _discover_new_topics(words, tag_topics))
    return comments.join(all_topics, "comment_no", "left").drop("comment_no", "clauses")


def _compute_tag_evidence(comments: DataFrame, words: DataFrame) -> DataFrame:
    """Return each word's best tag as ``topic``, with ``evidence`` from 0 (the tag's base rate) to 1 (certainty)."""

    def count_by_tag(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.select(*keys, F.explode(parse_selected_tags()).alias("topic"))
            .groupBy(*keys, "topic")
            .count()
        )

    is_tagged = F.size(parse_selected_tags()) > 0
    tagged_count = scalar_aggregate(comments, F.count_if(is_tagged))
    base_rates = count_by_tag(comments).select(
        "topic", (F.col("count") / (tagged_count + EVIDENCE_SMOOTHING)).alias("usual")
    )
    word_totals = (
        words.filter(is_tagged).groupBy("word").agg(F.count("*").alias("total"))
    )
    excess_rate = (
        F.col("count") / (F.col("total") + EVIDENCE_SMOOTHING) - F.col("usual")
    ) / (1 - F.col("usual"))
    candidates = (
        count_by_tag(words, "word")
        .join(base_rates, "topic")
        .join(word_totals, "word")
        .filter(excess_rate > 0)
    )
    scored = candidates.select(
        "word", "topic", (excess_rate**2).cast("decimal(7,6)").alias("evidence")
    )
    return first_per_key(scored, ["word"], [F.desc("evidence"), "topic"])


def _assign_clause_topics(comments: DataFrame, evidence: DataFrame) -> DataFrame:
    clauses = comments.select(
        "comment_no", F.posexplode("clauses").alias("clause_no", "words")
    )
    topic_scores = (
        join_null_safe(
            clauses.select("comment_no", "clause_no", F.explode("words").alias("word")),
            evidence,
            ["word"],
        )
        .groupBy("comment_no", "clause_no", "topic")
        .agg(F.sum("evidence").alias("evidence"), F.collect_list("word").alias("words"))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
    )
    best_topics = first_per_key(
        topic_scores, ["comment_no", "clause_no"], [F.desc("evidence"), "topic"]
    )
    all_words = F.array_distinct(F.flatten(F.collect_list("words")))
    return best_topics.groupBy("comment_no", "topic").agg(all_words.alias("words"))


def _discover_new_topics(words: DataFrame, tag_topics: DataFrame) -> DataFrame:
    """Assign a topic to each comment that is missing from ``tag_topics`` and contains a distinctive word.

    A comment's keyword is its most frequent distinctive word. Its topic is the most common keyword among comments
    containing that word, so 'rattles' maps to 'basket' if most comments with 'rattles' have the keyword 'basket'.
    """
    unassigned_words = words.join(tag_topics, "comment_no", "left_anti").select(
        "comment_no", "word"
    )
    distinctive_words = (
        unassigned_words.groupBy("word")
        .agg(F.count("*").alias("left"))
        .join(words.groupBy("word").count(), "word")
        .filter(
            (F.col("left") > 1)
            & (F.col("left") >= DISTINCTIVE_WORD_SHARE * F.col("count"))
        )
    )
    keywords = stash(
        join_null_safe(unassigned_words, distinctive_words, ["word"])
        .groupBy("comment_no")
        .agg(
            F.min_by("word", F.struct(-F.col("left"), "word")).alias("word"),
            F.collect_list("word").alias("words"),
        )
    )
    cooccurrences = keywords.select(
        F.col("word").alias("topic"), F.explode("words").alias("word")
    ).groupBy("word", "topic")
    word_topics = first_per_key(
        cooccurrences.count(), ["word"], [F.desc("count"), "topic"]
    )
    return join_null_safe(keywords, word_topics, ["word"]).select(
        "comment_no", "topic", "words"
    )


def _get_top_terms(mentions: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("count"), "word")
    )
    return (
        mentions.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
        .withColumn("place", rank)
        .filter(F.col("place") <= TOP_TERM_COUNT)
        .groupBy("topic")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
            ).alias("terms")
        )
    )
