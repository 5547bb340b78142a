"""Match job openings across job boards.

An opening is identified by its normalized company and title. Postings within a group are never
self-joined, so the row count stays linear in the number of postings per opening.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, with_known_size
from feedloom.functions.json_values import as_string
from feedloom.functions.records import get_field_by_kind
from feedloom.functions.text import cleaned, match_form
from feedloom.functions.times import utc_week_start
from feedloom.model import POSTING_KEY
from feedloom.operators.components import component_roots
from feedloom.operators.postings import names, published_at
from feedloom.operators.skew import with_group_summary

OPENING_KEY = ["company_key", "title_key"]

# Application link field for each feed kind that provides one.
LINK_FIELDS = {"cursor": "applicationLink", "array": "apply_url"}

MIN_SIMILARITY = Fraction(3, 4)
# A title with up to this many words has at most 46 word subsets that a similar title could share.
SHORT_TITLE_WORDS = 9


def build_match_keys(postings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the posting key, nullable opening key and `extra_columns` from `postings.current` rows."""
    title, company = names()
    keys = match_form(company).alias("company_key"), match_form(title).alias(
        "title_key"
    )
    return checkpoint(postings.select(*POSTING_KEY, *keys, *extra_columns))


def _get_dated_openings(postings: DataFrame) -> DataFrame:
    return build_match_keys(postings, published_at()).dropna(subset=OPENING_KEY)


def find_cross_posted(postings: DataFrame) -> DataFrame:
    """Return postings whose opening appears on at least two boards, marking the earliest published as primary."""
    sort_key = F.struct(
        F.isnull("published_at").alias("undated"), "published_at", *POSTING_KEY
    )
    grouped = with_group_summary(
        _get_dated_openings(postings),
        OPENING_KEY,
        POSTING_KEY,
        F.count("*").alias("group_postings"),
        F.count_distinct("source").alias("group_sources"),
        F.min(sort_key).alias("primary"),
    )
    return grouped.filter(F.col("group_sources") > 1).select(
        *POSTING_KEY,
        *OPENING_KEY,
        "group_postings",
        "group_sources",
        (sort_key == F.col("primary")).alias("is_primary"),
    )


def _aggregate_listings(openings: DataFrame) -> DataFrame:
    """Return one row per opening and board, with the opening's aggregates across all boards."""
    per_board = openings.groupBy(*OPENING_KEY, "source").agg(
        F.min("published_at").alias("published_at"), F.count("*").alias("postings")
    )
    return with_group_summary(
        per_board,
        OPENING_KEY,
        ["source"],
        F.count("*").alias("boards"),
        F.min("source").alias("first_board"),
        F.min("published_at").alias("first_published_at"),
    )


def compute_source_overlap(postings: DataFrame) -> DataFrame:
    """Compute each board's share of exclusive openings and the number of shared openings it published first."""
    is_shared = F.col("boards") > 1
    opening_count = F.count("*")
    exclusive_count = F.count_if(~is_shared)
    return (
        _aggregate_listings(_get_dated_openings(postings))
        .groupBy("source")
        .agg(
            opening_count.alias("openings"),
            exclusive_count.alias("exclusive"),
            (exclusive_count / opening_count).alias("exclusive_share"),
            F.count_if(
                is_shared & (F.col("published_at") == F.col("first_published_at"))
            ).alias("published_first"),
        )
    )


def count_weekly_openings(postings: DataFrame) -> DataFrame:
    """Count each company's openings by week of first publication on any board, with a running total."""
    weekly_counts = (
        _aggregate_listings(_get_dated_openings(postings).dropna(subset="published_at"))
        .groupBy(
            "company_key", utc_week_start("first_published_at").alias("week_start")
        )
        .agg(
            F.count_if(F.col("source") == F.col("first_board")).alias("openings"),
            F.sum("postings").alias("postings"),
            F.count_distinct("source").alias("boards"),
        )
    )
    cumulative_window = Window.partitionBy("company_key").orderBy("week_start")
    return weekly_counts.withColumn(
        "openings_to_date", F.sum("openings").over(cumulative_window)
    )


def cluster_postings(postings: DataFrame) -> DataFrame:
    """Cluster postings into connected components by shared opening or application link.

    Graph nodes are openings rather than postings, and only links shared by multiple openings add edges.
    """
    apply_url = as_string(
        get_field_by_kind(F.col("fields"), F.col("kind"), **LINK_FIELDS)
    )
    link = cleaned(F.split(apply_url, "[?#]", 2)[0])
    # Normalized keys never contain "|", so the three types of node label cannot collide.
    keyed = build_match_keys(
        postings, F.concat(F.lit("|link|"), link).alias("link")
    ).select(
        *POSTING_KEY,
        "link",
        F.concat("company_key", F.lit("|"), "title_key").alias("opening"),
    )
    linked = with_group_summary(
        keyed.dropna(subset="link"),
        ["link"],
        POSTING_KEY,
        F.min("opening").alias("link_opening"),
    )
    rows = checkpoint(
        linked.unionByName(keyed.filter(F.isnull("link")), allowMissingColumns=True)
    )

    roots = component_roots(rows.select("opening", "link_opening").dropna())
    node = F.coalesce(
        "opening",
        "link_opening",
        "link",
        F.concat(F.lit("|alone|"), F.to_json(F.array(*POSTING_KEY))),
    )
    labelled = rows.select(*POSTING_KEY, node.alias("node")).join(roots, "node", "left")
    members = checkpoint(
        labelled.select(*POSTING_KEY, F.coalesce("root", "node").alias("cluster"))
    )
    aggregates = F.min(F.struct(*POSTING_KEY)).alias("least"), F.count("*").alias(
        "cluster_size"
    )
    return with_group_summary(members, ["cluster"], POSTING_KEY, *aggregates).select(
        *POSTING_KEY,
        F.col("least.source").alias("cluster_source"),
        F.col("least.source_job_id").alias("cluster_job_id"),
        "cluster_size",
    )


def catalog(members: DataFrame) -> DataFrame:
    """Merge `postings.normalize_postings` rows that have a cluster key into one row per job.

    Title, company and publish time each take the first non-null value in publication order.
    """
    sort_columns = [
        F.isnull("published_at").alias("undated"),
        "published_at",
        *POSTING_KEY,
    ]

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.isnotnull(name), F.struct(*sort_columns))).alias(
            name
        )

    def union_arrays(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    listings = F.sort_array(
        F.collect_list(
            F.struct(*sort_columns[:2], F.struct(*POSTING_KEY, "url").alias("listing"))
        )
    )
    return members.groupBy("cluster_source", "cluster_job_id").agg(
        *map(first_non_null, ("title", "company", "published_at")),
        *map(union_arrays, ("locations", "tags")),
        F.max("last_seen_at").alias("last_seen_at"),
        listings["listing"].alias("listings"),
    )


def _join_title_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join titles within a company on `join_keys`, keeping pairs where `title_a < title_b`."""
    left_titles = left.select(
        "company_key", *join_keys, F.col("title_key").alias("title_a")
    )
    right_titles = right.select(
        "company_key", *join_keys, F.col("title_key").alias("title_b")
    )
    pairs = left_titles.join(right_titles, ["company_key", *join_keys]).filter(
        F.col("title_a") < F.col("title_b")
    )
    return pairs.select("company_key", "title_a", "title_b")


def _find_short_title_pairs(titles: DataFrame) -> DataFrame:
    """Join short titles on each possible word intersection and the number of omitted words.

    Only combinations that meet the similarity threshold are joined, so there are no false positives.
    """
    omission_masks = [
        [
            sum(1 << position for position in positions)
            for count in range(size - ceil(size * MIN_SIMILARITY) + 1)
            for positions in combinations(range(size), count)
        ]
        for size in range(1, SHORT_TITLE_WORDS + 1)
    ]
    masks = F.element_at(
        F.from_json(F.lit(str(omission_masks)), "array<array<int>>"), F.size("words")
    )
    shared_words = F.filter(
        "words", lambda _, position: F.bit_get("mask", position) == 0
    )
    subsets = (
        titles.filter(F.size("words") <= SHORT_TITLE_WORDS)
        .withColumn("mask", F.explode(masks))
        .select(
            *OPENING_KEY,
            shared_words.alias("shared"),
            F.bit_count("mask").alias("left_out"),
        )
    )
    max_union_size = F.floor(
        F.size("shared") * MIN_SIMILARITY.denominator / MIN_SIMILARITY.numerator
    ).cast("int")
    other_omission_counts = F.sequence(
        F.lit(0), max_union_size - F.size("shared") - F.col("left_out")
    )
    return _join_title_pairs(
        subsets.withColumn("left_out", F.explode(other_omission_counts)),
        subsets,
        ["shared", "left_out"],
    )


def _find_long_title_candidates(titles: DataFrame) -> DataFrame:
    """Find candidate pairs by prefix filtering (Xiao et al., 2008) for titles with too many subsets to enumerate.

    With words sorted by ascending frequency, the first shared word must leave enough words in both titles to meet
    the threshold. Titles are shuffled as compact ids, so the cost per title is roughly linear in its word count.
    """
    eligible_titles = titles.filter(
        F.size("words") >= ceil((SHORT_TITLE_WORDS + 1) * MIN_SIMILARITY)
    )
    titles_with_ids = with_known_size(
        eligible_titles.withColumn("title", F.monotonically_increasing_id())
    )
    words = titles_with_ids.select(
        "title", F.xxhash64("company_key").alias("company"), "words"
    )
    words = words.withColumn("word", F.explode("words")).select(
        "title", F.xxhash64("company", "word").alias("word")
    )
    size = F.size("ranked")
    prefix = F.slice("ranked", 1, size - F.ceil(size * float(MIN_SIMILARITY)) + 1)
    prefixes = checkpoint(
        with_group_summary(words, ["word"], ["title"], F.count("*").alias("uses"))
        .groupBy("title")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "word")))["word"].alias(
                "ranked"
            )
        )
        .select("title", size.alias("size"), prefix.alias("rarest"))
        .select("title", "size", F.posexplode("rarest").alias("place", "word"))
    )
    other_prefixes = prefixes.toDF("other", "other_size", "other_place", "word")
    max_overlap = F.least(
        F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")
    )
    may_be_similar = max_overlap >= (
        F.col("size") + F.col("other_size") - max_overlap
    ) * float(MIN_SIMILARITY)
    is_long = F.greatest("size", "other_size") > SHORT_TITLE_WORDS
    candidates = prefixes.join(other_prefixes, "word").filter(
        (F.col("title") < F.col("other")) & is_long & may_be_similar
    )
    title_lookup = titles_with_ids.select("title", *OPENING_KEY)
    return (
        candidates.select("title", "other")
        .distinct()
        .join(title_lookup, "title")
        .join(
            title_lookup.toDF("other", "company_key", "other_key"),
            ["other", "company_key"],
        )
        .select(
            "company_key",
            F.least("title_key", "other_key"),
            F.greatest("title_key", "other_key"),
        )
    )


def find_similar_title_pairs(openings: DataFrame) -> DataFrame:
    """Return all title pairs within a company whose word sets have a Jaccard similarity of at least 0.75."""

    def to_word_set(title_column: str) -> Column:
        return F.array_sort(F.array_distinct(F.split(title_column, " ")))

    titles = (
        openings.select(*OPENING_KEY)
        .dropna()
        .distinct()
        .withColumn("words", to_word_set("title_key"))
    )
    word_sets = to_word_set("title_a"), to_word_set("title_b")
    return (
        _find_short_title_pairs(titles)
        .union(_find_long_title_candidates(titles))
        .withColumn(
            "similarity",
            F.size(F.array_intersect(*word_sets)) / F.size(F.array_union(*word_sets)),
        )
        .filter(F.col("similarity") >= float(MIN_SIMILARITY))
        .distinct()
    )
