"""Graph analytics jobs on the bipartite graph of people and titles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.film import CREDITS, EPISODES, TITLES
from snapsync.operators.graph import (
    compute_pagerank,
    connected_components,
    find_roots,
    shortest_distances,
)
from snapsync.operators.joins import sliced_join, adaptive_skew_join
from snapsync.operators.overlap import find_recurring_pairs, find_similar_sets
from snapsync.scratch import materialize, save
from snapsync.sources.archive import Archive

PAGERANK_ITERATIONS = 10
PAGERANK_DAMPING = 0.85
MIN_CAST_SIZE = 4
MIN_CAST_SIMILARITY = Fraction(7, 10)


def _get_cast_members(archive: Archive) -> DataFrame:
    """Return the distinct pairs of person (`member`) and title (`group`) in the current credits."""
    credits_df = archive.current(CREDITS, small_sorts=True)
    return (
        credits_df.selectExpr("nconst AS member", "tconst AS group").dropna().distinct()
    )


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people credited together in at least two works, counting a whole series as one work.

    Rolling episodes up to their series keeps the regulars of a single series from qualifying. Counts are exact
    regardless of cast size.
    """
    archive = Archive(spark, data_dir)
    episode_parents = archive.current(EPISODES).selectExpr(
        "tconst AS group", "parenttconst"
    )
    casts = adaptive_skew_join(
        _get_cast_members(archive), episode_parents, "group", "left"
    )
    pairs = find_recurring_pairs(
        casts.selectExpr("member", "group", "coalesce(parenttconst, group) AS family")
    )
    return pairs.toDF("nconst_a", "nconst_b", "n_titles", "n_works")


def similar_cast_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate titles by cast similarity.

    Returns every pair of titles with at least four cast members each and a Jaccard similarity of at least 0.7.
    Episodes are excluded because they naturally share casts, and smaller casts because they can match by chance.
    """
    archive = Archive(spark, data_dir)
    eligible = (
        archive.current(TITLES)
        .filter("titletype <> 'tvEpisode'")
        .selectExpr("tconst AS group")
    )
    casts = adaptive_skew_join(
        _get_cast_members(archive), eligible, "group"
    ).selectExpr("group AS set_id", "member AS element")
    return find_similar_sets(casts, MIN_CAST_SIMILARITY, MIN_CAST_SIZE).toDF(
        "tconst_a", "tconst_b", "n_shared", "jaccard"
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of people linked by shared titles, labelling each with its minimum `nconst`.

    Nearly everyone is in one giant component, so small components indicate isolated communities or bad keys.
    """
    labelled = materialize(
        connected_components(materialize(_get_cast_members(Archive(spark, data_dir))))
    )
    # Count separately: multiple distinct counts in one aggregation make a task sort three copies of its credits.
    people = save(labelled.select("member", "component").distinct())
    title_counts = (
        labelled.select("group", "component")
        .distinct()
        .groupBy("component")
        .agg(F.count("*").alias("n_titles"))
    )
    components = people.rows.groupBy("component").agg(
        F.min("member").alias("least"), F.count("*").alias("n_people")
    )
    joined = sliced_join(
        people.rows,
        components.join(title_counts, "component"),
        "component",
        people.n_rows,
    )
    return joined.selectExpr(
        "member AS nconst", "least AS component", "n_people", "n_titles"
    )


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's shortest-path distance, in shared titles, from the most credited person.

    `via_nconst` is the predecessor; follow it to reconstruct a shortest path. Unreachable people have nulls.
    """
    casts = materialize(_get_cast_members(Archive(spark, data_dir)))
    people = casts.groupBy("member").agg(F.count("*").alias("n_titles"))
    source_node = people.orderBy(F.desc("n_titles"), "member").limit(1)
    distances = people.join(shortest_distances(casts, source_node), "member", "left")
    return distances.selectExpr("member AS nconst", "distance", "via AS via_nconst")


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score people by their PageRank in the credits graph.

    Unlike a credit count, PageRank rewards working with people who are themselves well connected. The mean score
    is 1.
    """
    scores = compute_pagerank(
        materialize(_get_cast_members(Archive(spark, data_dir))),
        PAGERANK_ITERATIONS,
        PAGERANK_DAMPING,
    )
    return scores.toDF("nconst", "n_titles", "score")


def episode_root_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nested episodes to their root series, and flag cycles in the parent hierarchy.

    Reports that use only the direct parent would split such a series. An episode whose parent chain has a cycle
    has no root and needs repair.
    """
    archive = Archive(spark, data_dir)
    roots = find_roots(
        archive.current(EPISODES).selectExpr("tconst AS node", "parenttconst AS parent")
    )
    title_types = archive.current(TITLES).selectExpr(
        "tconst AS root", "titletype AS root_type"
    )
    return adaptive_skew_join(roots, title_types, "root", "left").selectExpr(
        "node AS tconst",
        "root AS root_tconst",
        "int(depth) AS depth",
        "root_type",
        "loops",
    )
