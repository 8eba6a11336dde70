"""Named queries: each takes a SparkSession and a table folder and returns a DataFrame.

These are the library's runnable entry points over a folder of the project's
tables (see ``haulstat.sources.tables``).  They read the tables they need,
choose the analyst's default parameters from the data where a query has
parameters, and compose operators.  Jobs that store a table write under the
session's warehouse (``haulstat.sources.session.output_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstat.operators import ordering, ranking
from haulstat.sources import tables as T
from haulstat.sources.tables import read_table


# --- ranking -----------------------------------------------------------------

def review_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking.review_rollup(read_table(spark, sf_dir, T.REVIEWS))


def join_review_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    profiles = read_table(spark, sf_dir, T.PROFILES)
    return ranking.join_review_rollup(profiles, review_rollup(spark, sf_dir))


def global_priors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking.global_priors(join_review_rollup(spark, sf_dir))


def bayesian_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking.rollup_with_bayesian(read_table(spark, sf_dir, T.REVIEWS))


def ranking_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ranked companies, computed but not stored."""
    return ranking.company_ranking(read_table(spark, sf_dir, T.PROFILES), read_table(spark, sf_dir, T.REVIEWS))


def rank_by_locality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking.rank_by_locality(ranking_table(spark, sf_dir))


def _busiest_locality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking.busiest_company_locality(read_table(spark, sf_dir, T.PROFILES), read_table(spark, sf_dir, T.REVIEWS))


def filter_locality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranking rows of the most-reviewed company's state and city."""
    return ranking.filter_locality(ranking_table(spark, sf_dir), _busiest_locality(spark, sf_dir))


def locality_top_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten best companies of the most-reviewed company's state and city."""
    return ranking.locality_top_companies(ranking_table(spark, sf_dir), _busiest_locality(spark, sf_dir), k=10)


def sort_by_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    order = [F.desc_nulls_last("bayesian_average")] + [F.asc_nulls_last(c) for c in ranking.PROFILE_COLUMNS]
    return ordering.with_position(ranking_table(spark, sf_dir), order, "position", "bigint")


def company_rating_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking.rating_drift(read_table(spark, sf_dir, T.REVIEWS))


def project_rename(spark: SparkSession, sf_dir: str) -> DataFrame:
    reviews = read_table(spark, sf_dir, T.REVIEWS)
    return reviews.select(
        "google_id",
        "review_id",
        F.col("reviews").alias("number_of_reviews"),
        "rating",
        F.col("rating").alias("company_rating"),
    )


# --- cleaning ------------------------------------------------------------------

from haulstat.operators import cleaning, history, profiling  # noqa: E402
from haulstat.sources import sql as sqlsrc  # noqa: E402


def filter_nonempty_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.filter_nonempty_text(read_table(spark, sf_dir, T.REVIEWS))


def filter_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    profiles = read_table(spark, sf_dir, T.PROFILES)
    return cleaning.filter_missing(profiles, "phone", "present").select("google_id", "name", "phone", "scraped_at")


def filter_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reviews of the most-reviewed company."""
    reviews = read_table(spark, sf_dir, T.REVIEWS)
    return cleaning.filter_by_key(reviews, "google_id", ranking.busiest_company(reviews)).select(
        "google_id", "review_id", "rating", "reviews", "review_text", "scraped_at"
    )


def fill_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.fill_missing(read_table(spark, sf_dir, T.SNAPSHOTS), "")


def normalize_phones(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.normalize_phones(read_table(spark, sf_dir, T.PROFILES))


# --- current state and history ---------------------------------------------------

def profile_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.latest_per_key(read_table(spark, sf_dir, T.PROFILES), "google_id", "scraped_at")


def review_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.latest_per_key(read_table(spark, sf_dir, T.REVIEWS), "review_id", "scraped_at")


def carrier_snapshot_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    snaps = read_table(spark, sf_dir, T.SNAPSHOTS)
    return history.validity_history(
        snaps, "usdot_num", "snapshot_date", ["company_name", "registered_address", "phone_number"]
    )


def carrier_complaint_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.complaint_rates(
        read_table(spark, sf_dir, T.REGISTRY), read_table(spark, sf_dir, T.SNAPSHOTS), read_table(spark, sf_dir, T.COMPLAINTS)
    )


def carrier_safety_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.safety_trend(read_table(spark, sf_dir, T.SAFETY))


def carrier_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.carrier_overview(
        read_table(spark, sf_dir, T.REGISTRY),
        read_table(spark, sf_dir, T.SNAPSHOTS),
        read_table(spark, sf_dir, T.SAFETY),
        read_table(spark, sf_dir, T.COMPLAINTS),
    )


# --- profiling -------------------------------------------------------------------

LOCATION_GROUPINGS = {
    "country_state": ("country", "state"),
    "country_us_state": ("country", "us_state"),
    "us_state_city": ("us_state", "city"),
}


def group_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.group_sizes(read_table(spark, sf_dir, T.PROFILES), LOCATION_GROUPINGS)


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.value_counts(read_table(spark, sf_dir, T.PROFILES), "type")


def distinct_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.distinct_count(read_table(spark, sf_dir, T.REVIEWS), ["google_id", "review_id", "author_id"])


def column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct values per column within the most-reviewed company's reviews."""
    reviews = read_table(spark, sf_dir, T.REVIEWS)
    return profiling.column_cardinality(cleaning.filter_by_key(reviews, "google_id", ranking.busiest_company(reviews)))


PROFILED_TABLES = (T.PROFILES, T.REVIEWS, T.TRANSLATIONS, T.REGISTRY, T.SNAPSHOTS, T.SAFETY, T.COMPLAINTS)


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.table_profile({name: read_table(spark, sf_dir, name) for name in PROFILED_TABLES})


def join_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.join_coverage(read_table(spark, sf_dir, T.REVIEWS), read_table(spark, sf_dir, T.PROFILES))


def review_response_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.response_latency(read_table(spark, sf_dir, T.REVIEWS))


def review_duplicate_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.duplicate_audit(read_table(spark, sf_dir, T.REVIEWS), "review_id")


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    reviews = read_table(spark, sf_dir, T.REVIEWS)
    rest = [c for c in reviews.columns if c not in ("review_id", "scraped_at")]
    order = [F.asc("review_id"), F.asc("scraped_at")] + [F.asc_nulls_first(c) for c in rest]
    return profiling.head_rows(reviews, order, 5)


# --- SQL -------------------------------------------------------------------------

def sql_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = {name: read_table(spark, sf_dir, name) for name in (T.PROFILES, T.REVIEWS)}
    return sqlsrc.sql_query(spark, tables, sqlsrc.RANKING_SELECT)


def sql_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = {T.SNAPSHOTS: read_table(spark, sf_dir, T.SNAPSHOTS)}
    return sqlsrc.create_table_as(spark, tables, "snapshot_summary", sqlsrc.SNAPSHOT_SUMMARY_SELECT)


# --- sentiment -------------------------------------------------------------------

from haulstat.functions.text import has_text  # noqa: E402
from haulstat.operators import sentiment  # noqa: E402


def _word_lists(spark: SparkSession, sf_dir: str):
    return (
        read_table(spark, sf_dir, T.LEXICON),
        read_table(spark, sf_dir, T.INTENSIFIERS),
        read_table(spark, sf_dir, T.STOP_WORDS),
    )


def review_polarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    lexicon, intensifiers, _ = _word_lists(spark, sf_dir)
    reviews = read_table(spark, sf_dir, T.REVIEWS).select("review_id", "google_id", "review_text")
    return sentiment.with_review_polarity(reviews, lexicon, intensifiers).select("review_id", "google_id", "polarity")


def detect_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, _, stop_words = _word_lists(spark, sf_dir)
    reviews = read_table(spark, sf_dir, T.REVIEWS).select("review_id", "review_text")
    return sentiment.with_language(reviews, stop_words).select("review_id", "lang")


def multilingual_polarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    lexicon, _, stop_words = _word_lists(spark, sf_dir)
    reviews = read_table(spark, sf_dir, T.REVIEWS).select("review_id", "review_text")
    return sentiment.with_multilingual_polarity(reviews, lexicon, stop_words).select("review_id", "lang", "polarity")


def _both_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    lexicon, intensifiers, stop_words = _word_lists(spark, sf_dir)
    reviews = read_table(spark, sf_dir, T.REVIEWS).select("review_id", "google_id", "review_text")
    return sentiment.with_both_scores(reviews, lexicon, intensifiers, stop_words)


def fallback_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    both = _both_scores(spark, sf_dir)
    return both.select("review_id", "google_id", F.coalesce("sign_polarity", "graded_polarity").alias("score"))


def compare_scorers(spark: SparkSession, sf_dir: str) -> DataFrame:
    both = _both_scores(spark, sf_dir).where(has_text("review_text"))
    order = [
        F.asc_nulls_last("sign_polarity"),
        F.asc_nulls_last("graded_polarity"),
        F.asc("review_id"),
        F.asc("review_text"),
    ]
    return ordering.with_position(
        both.select("review_id", "review_text", "graded_polarity", "sign_polarity"), order, "position", "bigint"
    )


def route_translation(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, _, stop_words = _word_lists(spark, sf_dir)
    reviews = read_table(spark, sf_dir, T.REVIEWS).where(has_text("review_text")).select("review_id", "review_text")
    tagged = sentiment.with_language(reviews, stop_words)
    routed = sentiment.route_translation(tagged, read_table(spark, sf_dir, T.TRANSLATIONS))
    return routed.select("review_id", "lang", "text_en")


def chunk_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sentiment.chunk_text(read_table(spark, sf_dir, T.REVIEWS))


def sentiment_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sentiment.score_rollup(review_polarity(spark, sf_dir), "polarity")


def company_sentiment_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smoothed sentiment per company, computed but not stored."""
    lexicon, intensifiers, _ = _word_lists(spark, sf_dir)
    return sentiment.company_sentiment(read_table(spark, sf_dir, T.REVIEWS), lexicon, intensifiers)


def company_sentiment_combined(spark: SparkSession, sf_dir: str) -> DataFrame:
    lexicon, intensifiers, stop_words = _word_lists(spark, sf_dir)
    return sentiment.company_sentiment_combined(
        read_table(spark, sf_dir, T.REVIEWS), read_table(spark, sf_dir, T.TRANSLATIONS), lexicon, intensifiers, stop_words
    )


def ranking_with_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    ranked = ranking_table(spark, sf_dir).select("google_id", "name", "us_state", "city", "bayesian_average")
    return ranked.join(company_sentiment_table(spark, sf_dir), "google_id", "left")


def review_language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, _, stop_words = _word_lists(spark, sf_dir)
    reviews = read_table(spark, sf_dir, T.REVIEWS).where(has_text("review_text")).select("google_id", "review_text")
    tagged = sentiment.with_language(reviews, stop_words)
    total = tagged.select(F.count(F.lit(1))).scalar()
    return tagged.groupBy("lang").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("google_id").alias("companies"),
    ).withColumn("share", F.col("reviews") / total)


# --- linkage ---------------------------------------------------------------------

from haulstat.functions.keys import token_sorted  # noqa: E402


def _link_inputs(spark: SparkSession, sf_dir: str):
    return read_table(spark, sf_dir, T.SNAPSHOTS), read_table(spark, sf_dir, T.PROFILES)


from haulstat.operators import graph  # noqa: E402


# --- sketches, classifiers, terms ------------------------------------------------------

from haulstat.operators import classify, sketches, terms  # noqa: E402


def approx_distinct_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    reviews = read_table(spark, sf_dir, T.REVIEWS)
    return sketches.approx_distinct_per_group(
        reviews, "google_id", {"approx_reviewers": "author_id", "approx_reviews": "review_id"}
    )


def approx_top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sketches.heavy_hitters(read_table(spark, sf_dir, T.REVIEWS), "google_id", share=0.01, error=0.005)


def classify_chunked(spark: SparkSession, sf_dir: str) -> DataFrame:
    reviews = read_table(spark, sf_dir, T.REVIEWS).select("review_id", "review_text")
    return classify.classify_chunked(reviews, classify.punctuation_model)


def review_star_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    lexicon, intensifiers, stop_words = _word_lists(spark, sf_dir)
    return classify.star_classifier(read_table(spark, sf_dir, T.REVIEWS), lexicon, intensifiers, stop_words)


def complaint_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return terms.term_counts(
        read_table(spark, sf_dir, T.COMPLAINTS), "complaint_id", "description", read_table(spark, sf_dir, T.STOP_WORDS)
    )


# --- stored jobs -------------------------------------------------------------------
from haulstat.sources.session import output_root  # noqa: E402


# --- company tables from several jobs ------------------------------------------------

from haulstat.operators import rank_history, themes  # noqa: E402
from haulstat.plans import validation  # noqa: E402


def ranking_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rank_history.ranking_history(read_table(spark, sf_dir, T.PROFILES), read_table(spark, sf_dir, T.REVIEWS))


def rating_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return themes.rating_themes(read_table(spark, sf_dir, T.REVIEWS), read_table(spark, sf_dir, T.STOP_WORDS))


def validated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the source tables into clean and quarantined rows under ``<warehouse>/haulstat/validated``."""
    tables = {name: read_table(spark, sf_dir, name) for name in T.SOURCE_TABLES}
    return validation.validated_load(tables, f"{output_root(spark)}/validated")


# --- places, carriers' records and suspicious reviews ---------------------------------

from haulstat.operators import localities, planted  # noqa: E402


def standardized_localities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return localities.standardized_localities(read_table(spark, sf_dir, T.PROFILES))


def locality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return localities.locality_report(standardized_localities(spark, sf_dir), ranking_table(spark, sf_dir), review_dedup(spark, sf_dir))


def nearby_alternatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    return localities.nearby_alternatives(read_table(spark, sf_dir, T.PROFILES), ranking_table(spark, sf_dir))


def consolidated_theme_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return themes.theme_trend(read_table(spark, sf_dir, T.REVIEWS), read_table(spark, sf_dir, T.STOP_WORDS))


def suspicious_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return planted.suspicious_reviews(read_table(spark, sf_dir, T.REVIEWS))
