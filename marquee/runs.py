"""Entry points: each job of the library run over one catalogue folder.

Every function takes a SparkSession and the folder holding the raw tables
(``titles``, ``ratings``, ``people``, ``rating_updates``, ``tsv_lines`` as
``<name>.parquet``) and returns the job's result as a lazy DataFrame. Jobs that
store tables write them under a fresh folder in the cluster's shared checkpoint
folder unless given an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators import graph
from marquee.plans import (
    analyses,
    feed,
    feed_jobs,
    forecast,
    jobs,
    landing,
    learning,
    merging,
    people,
    prepare,
    quality,
    titles,
    warehouse,
)
from marquee.session import fresh_folder
from marquee.sources import tsv
from marquee.sources.store import TableStore
from marquee.streaming import alerts, feeds

# Preparation


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles with a start year and genres, typed."""
    return Catalog(spark, root).clean_titles


def typed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings read into a one-decimal rating and a vote count."""
    return Catalog(spark, root).typed_ratings


def performers(spark: SparkSession, root: str) -> DataFrame:
    """One row per person and acting profession."""
    return Catalog(spark, root).performers


def credits(spark: SparkSession, root: str) -> DataFrame:
    """One row per performer credit on a rated, clean known-for title."""
    return Catalog(spark, root).credits


def title_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct title types among clean titles."""
    return prepare.title_types(Catalog(spark, root).clean_titles)


def title_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per clean title and listed genre."""
    return prepare.title_genres(Catalog(spark, root).clean_titles)


def known_for_links(spark: SparkSession, root: str) -> DataFrame:
    """Every person's known-for list as person-title links."""
    cat = Catalog(spark, root)
    return prepare.known_for_links(cat.raw.people, cat.raw.titles)


# The seven report analyses


def titles_per_decade(spark: SparkSession, root: str) -> DataFrame:
    """Clean titles per release decade."""
    return analyses.titles_per_decade(Catalog(spark, root).clean_titles)


def top_genres_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Best genres by mean credit rating among well-voted titles."""
    return analyses.top_genres_by_rating(Catalog(spark, root).credits)


def top_titles_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Best title names per title type among well-voted titles."""
    return analyses.top_titles_per_type(Catalog(spark, root).credits)


def top_performers_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Best-rated performer names over movie credits."""
    return analyses.top_performers_by_rating(Catalog(spark, root).credits)


def genre_counts(spark: SparkSession, root: str, min_count: int = analyses.MIN_GENRE_CREDITS) -> DataFrame:
    """Credit rows per genre above a count limit, with shares."""
    return analyses.genre_counts(Catalog(spark, root).credits, min_count)


def titles_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Clean titles per title type, with shares."""
    return analyses.titles_per_type(Catalog(spark, root).clean_titles)


def most_credited_performers(spark: SparkSession, root: str) -> DataFrame:
    """Performer names with the most credits."""
    return analyses.most_credited_performers(Catalog(spark, root).credits)


# Title and genre analyses, each title counted once


def type_decade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean titles per release decade and title type."""
    return titles.type_decade_counts(Catalog(spark, root).clean_titles)


def adult_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Share of adult titles per decade."""
    return titles.adult_share_by_decade(Catalog(spark, root).clean_titles)


def retitled_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Share of titles per decade released under a different display name."""
    return titles.retitled_share_by_decade(Catalog(spark, root).clean_titles)


def genre_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Share of each genre among the titles of each decade."""
    return titles.genre_share_by_decade(Catalog(spark, root).clean_titles)


def genre_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of genres is listed together on one title."""
    return titles.genre_pair_cooccurrence(Catalog(spark, root).clean_titles)


def genre_rating_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile rating per genre."""
    cat = Catalog(spark, root)
    return titles.genre_rating_percentiles(cat.clean_titles, cat.typed_ratings)


def approx_genre_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched median and 90th percentile rating per genre."""
    cat = Catalog(spark, root)
    return titles.approx_genre_rating_quantiles(cat.clean_titles, cat.typed_ratings)


def duplicate_title_names(spark: SparkSession, root: str) -> DataFrame:
    """Clean titles sharing type, display name and start year."""
    return titles.duplicate_title_names(Catalog(spark, root).clean_titles)


def runtime_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Runtime minimum, median, mean and maximum per title type."""
    return titles.runtime_stats_by_type(Catalog(spark, root).clean_titles)


def votes_weighted_genre_rating(spark: SparkSession, root: str) -> DataFrame:
    """Vote-weighted mean rating per genre."""
    cat = Catalog(spark, root)
    return titles.votes_weighted_genre_rating(cat.clean_titles, cat.typed_ratings)


def top_titles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Best-rated well-voted titles per genre."""
    cat = Catalog(spark, root)
    return titles.top_titles_per_genre(cat.clean_titles, cat.typed_ratings)


def top_titles_per_decade(spark: SparkSession, root: str) -> DataFrame:
    """Best-rated well-voted titles per decade."""
    cat = Catalog(spark, root)
    return titles.top_titles_per_decade(cat.clean_titles, cat.typed_ratings)


def genre_ratings_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per genre over well-voted titles, each title once."""
    cat = Catalog(spark, root)
    return titles.genre_ratings_by_title(cat.clean_titles, cat.typed_ratings)


def genre_decade_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated titles, mean rating and votes per genre and decade."""
    cat = Catalog(spark, root)
    return titles.genre_decade_ratings(cat.clean_titles, cat.typed_ratings)


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Title ratings in whole-point buckets."""
    cat = Catalog(spark, root)
    return titles.rating_distribution(cat.typed_ratings, cat.raw.titles)


def genre_title_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Clean titles per genre and title type."""
    return titles.genre_title_counts_by_type(Catalog(spark, root).clean_titles)


def title_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over display names of clean titles."""
    return titles.title_word_frequency(Catalog(spark, root).clean_titles)


def title_sample_by_type(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% sample of clean titles per title type."""
    return titles.title_sample_by_type(Catalog(spark, root).clean_titles)


# People and credits


def cast_size_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Credit rows and distinct performers per credited title."""
    return people.cast_size_per_title(Catalog(spark, root).credits)


def costar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Performer pairs sharing two or more known-for titles."""
    return people.costar_pairs(Catalog(spark, root).credits)


def costar_pair_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Co-star pairs with the mean rating of the titles they share."""
    return people.costar_pair_ratings(Catalog(spark, root).credits)


def performer_career_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last release year and title count per performer."""
    cat = Catalog(spark, root)
    with_years = prepare.credits(cat.performers, cat.typed_ratings, cat.clean_titles, carry=("start_year",))
    return people.performer_career_span(with_years)


def performer_top_genre(spark: SparkSession, root: str) -> DataFrame:
    """Each performer's most frequent genre."""
    return people.performer_top_genre(Catalog(spark, root).credits)


def top_performers_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Most-credited performer names per title type."""
    return people.top_performers_per_type(Catalog(spark, root).credits)


def profession_counts(spark: SparkSession, root: str) -> DataFrame:
    """People listing each profession."""
    return people.profession_counts(Catalog(spark, root).raw.people)


def shared_name_performers(spark: SparkSession, root: str) -> DataFrame:
    """Names held by more than one person."""
    return people.shared_name_performers(Catalog(spark, root).raw.people)


def performer_rating_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Credit rows and mean rating per performer and release decade."""
    cat = Catalog(spark, root)
    with_years = prepare.credits(cat.performers, cat.typed_ratings, cat.clean_titles, carry=("start_year",))
    return people.performer_rating_by_decade(with_years)


def approx_distinct_performers_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Sketched count of distinct performers per genre."""
    return people.approx_distinct_performers_per_genre(Catalog(spark, root).credits)


# Data quality


def dangling_known_for(spark: SparkSession, root: str) -> DataFrame:
    """Known-for ids that match no title."""
    cat = Catalog(spark, root)
    return quality.dangling_known_for(cat.raw.people, cat.raw.titles)


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings rows for titles that do not exist."""
    cat = Catalog(spark, root)
    return quality.orphan_ratings(cat.raw.ratings, cat.raw.titles)


def title_coverage_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per title type: raw, clean, rated and credited titles."""
    cat = Catalog(spark, root)
    return quality.title_coverage_by_type(cat.raw.titles, cat.raw.ratings, cat.credits)


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every raw catalogue column."""
    cat = Catalog(spark, root)
    return quality.catalog_quality_report(cat.raw.titles, cat.raw.ratings, cat.raw.people)


# The rating-update feed


def rating_updates_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed updates, each updateId once."""
    return feed.dedup_updates(Catalog(spark, root).raw.rating_updates)


def ratings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ratings with the feed merged in."""
    cat = Catalog(spark, root)
    return feed.ratings_upsert(cat.typed_ratings, cat.raw.rating_updates)


def ratings_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each title's rating as of the default moment."""
    return feed.ratings_as_of(Catalog(spark, root).raw.rating_updates)


def late_update_report(spark: SparkSession, root: str) -> DataFrame:
    """Late arrivals and worst delay per arrival day."""
    return feed.late_update_report(Catalog(spark, root).raw.rating_updates)


def hourly_update_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid updates and top vote count per event hour and title."""
    return feed.hourly_update_counts(Catalog(spark, root).raw.rating_updates)


def trending_titles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Titles gaining the most votes per day."""
    return feed.trending_titles_daily(Catalog(spark, root).raw.rating_updates)


def title_rating_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Each title's closing rating and votes per day of the feed."""
    return feed.title_rating_trajectory(Catalog(spark, root).raw.rating_updates)


def rating_moves(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose rating moved by half a point or more over the feed."""
    return feed.rating_moves(Catalog(spark, root).raw.rating_updates)


def ratings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rating against the latest feed value."""
    cat = Catalog(spark, root)
    return feed.ratings_reconciliation(cat.typed_ratings, cat.raw.rating_updates)


def heavy_hitter_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles holding the largest shares of the feed."""
    return feed.heavy_hitter_titles(Catalog(spark, root).raw.rating_updates)


def ratings_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Each title's rating versions with validity intervals."""
    return feed.ratings_history_scd2(Catalog(spark, root).raw.rating_updates)


# Stored jobs. Without an output folder each run uses a fresh folder under the
# cluster's shared checkpoint folder.


def ingest_catalog(spark: SparkSession, root: str, out: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Store clean titles, typed ratings and performers; rows stored per table."""
    return jobs.ingest_catalog(spark, root, out or fresh_folder(spark, "stage"), file_format)


def build_credits(spark: SparkSession, root: str, out: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Store credits and title types from stored stage tables; rows stored per table."""
    out = out or fresh_folder(spark, "stage")
    jobs.ingest_catalog(spark, root, out, file_format)
    return jobs.build_credits(spark, out)


def catalog_report(spark: SparkSession, root: str, out: str | None = None, file_format: str = "parquet") -> DataFrame:
    """The seven analyses over stored stage tables, stored as one report table."""
    out = out or fresh_folder(spark, "stage")
    build_credits(spark, root, out, file_format)
    return jobs.catalog_report(spark, out)


def catalog_refresh(spark: SparkSession, root: str, out: str | None = None, file_format: str = "parquet") -> DataFrame:
    """The whole batch from raw tables to the stored report, resumable."""
    return jobs.catalog_refresh(spark, root, out or fresh_folder(spark, "refresh"), file_format)


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the rating feed changes in the report, line by line."""
    cat = Catalog(spark, root)
    merged = feed.merged_typed_ratings(feed.ratings_upsert(cat.typed_ratings, cat.raw.rating_updates))
    credits_after = prepare.credits(cat.performers, merged, cat.clean_titles)
    return jobs.report_changes(
        jobs.report_rows(cat.clean_titles, cat.credits), jobs.report_rows(cat.clean_titles, credits_after)
    )


def stage_table_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the raw tables by name and read them back."""
    return jobs.stage_table_roundtrip(spark, root, out or fresh_folder(spark, "tables"))


def stored_rating_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store accepted feed updates once each and quarantine invalid ones."""
    return feed_jobs.store_updates(spark, Catalog(spark, root).raw.rating_updates, out or fresh_folder(spark, "feed"))


def stored_ratings_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the feed into a stored ratings table, replacing it."""
    cat = Catalog(spark, root)
    out = out or fresh_folder(spark, "feed")
    feed_jobs.init_merged_ratings(spark, cat.typed_ratings, out)
    return feed_jobs.merge_feed(spark, cat.raw.rating_updates, out).select(
        "tconst", "average_rating", "num_votes", "updated_at", "source"
    )


def stored_ratings_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each title's rating versions."""
    return feed_jobs.store_history(spark, Catalog(spark, root).raw.rating_updates, out or fresh_folder(spark, "feed"))


def credits_incremental_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the feed and rebuild the stored credits of titles that it changed.

    The first run over an output folder builds the credits; later ones start from them.
    """
    cat = Catalog(spark, root)
    out = out or fresh_folder(spark, "stage")
    if not TableStore(spark, out).exists("credits"):
        build_credits(spark, root, out)
    feed_jobs.init_merged_ratings(spark, cat.typed_ratings, out)
    feed_jobs.merge_feed(spark, cat.raw.rating_updates, out)
    return feed_jobs.refresh_credits(spark, out)


def feed_freshness_by_title(spark: SparkSession, root: str) -> DataFrame:
    """How far the feed is ahead of each title's catalogue rating."""
    raw = Catalog(spark, root).raw
    return feed.feed_freshness(raw.ratings, raw.read("rating_times"), raw.rating_updates)


# Landed files


def tsv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed title files parsed into the nine raw title columns."""
    return tsv.scan_title_lines(Catalog(spark, root).raw.tsv_lines)


def tsv_scan_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Landed title files with column types inferred from the values."""
    return tsv.scan_title_lines_inferred(Catalog(spark, root).raw.tsv_lines)


def tsv_ingest_validated(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and load landed files; one summary row per file."""
    out = out or fresh_folder(spark, "landing")
    landing.load_landed_lines(spark, Catalog(spark, root).raw.tsv_lines, out)
    return landing.ledger_summary(spark, out)


def landed_catalog_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed records into the stored catalogue; what became of each record."""
    raw = Catalog(spark, root).raw
    return merging.merge_landed(spark, raw.tsv_lines, raw, out or fresh_folder(spark, "catalogue"))


# Publishing


def warehouse_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the catalogue and its rating feed into a star schema; the size of each table."""
    return warehouse.load_warehouse(spark, Catalog(spark, root).raw, out or fresh_folder(spark, "warehouse"))


# Streams


def ratings_stream_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the feed into a current-ratings table."""
    return feeds.stream_latest_ratings(spark, root, out or fresh_folder(spark, "stream"))


def hourly_update_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the feed into per-hour update counts."""
    return feeds.stream_hourly_counts(spark, root, out or fresh_folder(spark, "stream"))


def rating_drop_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the feed and raise an alert when a title's rating falls against the day before."""
    return alerts.stream_drop_alerts(spark, root, out or fresh_folder(spark, "stream"))


def landing_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream landed files through validation and loading."""
    return feeds.stream_landing_ingest(spark, root, out or fresh_folder(spark, "stream"))


# The performer-title network


def related_titles(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Titles most related to each title by shared performers."""
    return people.related_titles(Catalog(spark, root).credits, top_n)


def performer_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of performers linked by shared titles."""
    return graph.connected_components(graph.person_title_edges(Catalog(spark, root).credits))


def separation_degrees(spark: SparkSession, root: str, seed: str | None = None) -> DataFrame:
    """Degrees of separation from ``seed`` (default: the most-credited person)."""
    links = Catalog(spark, root).credits.groupBy("person_id", "title_id").count().checkpoint()
    if seed is None:
        persons = links.groupBy("person_id").agg(F.sum("count").alias("credits"))
        first = persons.orderBy(F.desc("credits"), "person_id").first()
        seed = first["person_id"] if first else None
    return graph.bfs_degrees(links.select("person_id", "title_id"), seed)


def performer_title_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every performer and title in the performer-title network."""
    return graph.pagerank(graph.person_title_edges(Catalog(spark, root).credits))


# Learning


def rating_regression(spark: SparkSession, root: str) -> DataFrame:
    """Predicted ratings of held-out titles."""
    cat = Catalog(spark, root)
    return learning.rating_regression(cat.clean_titles, cat.typed_ratings)


def vote_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each title's votes at its latest update, forecast from the earlier part of the feed."""
    return forecast.vote_forecast(Catalog(spark, root).raw.rating_updates)


def high_rating_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Scores that held-out titles are rated 7.0 or more."""
    cat = Catalog(spark, root)
    return learning.high_rating_classifier(cat.clean_titles, cat.typed_ratings)


def title_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of similar clean titles, with each title's rating to compare clusters by."""
    cat = Catalog(spark, root)
    return learning.title_clusters(cat.clean_titles).join(cat.typed_ratings.select("tconst", "rating"), "tconst", "left")


def similar_title_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of titles with near-duplicate display names."""
    return titles.similar_title_names(Catalog(spark, root).clean_titles)
