"""One entry point per report: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the raw tables as ``<name>.parquet``: ``log_lines``,
``tag_lines``, ``city_lines``, ``search_pages`` and ``attendee_pages``.
Each function reads only the tables its report needs and returns the lazy
result; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import events as EV
from tagpulse.plans import approximate as AP
from tagpulse.plans import attendee_analytics as AA
from tagpulse.plans import audience as AU
from tagpulse.plans import campaigns as CA
from tagpulse.plans import dictionary_quality as DQ
from tagpulse.plans import erasure as ER
from tagpulse.plans import event_analytics as EA
from tagpulse.plans import history as H
from tagpulse.plans import learning as ML
from tagpulse.plans import log_activity as LA
from tagpulse.plans import merge as MERGE
from tagpulse.plans import nearest as NE
from tagpulse.plans import quarantine as Q
from tagpulse.plans import reports as R
from tagpulse.plans import run as RUN
from tagpulse.plans import similar_events as SE
from tagpulse.plans import snapshots as SN
from tagpulse.plans.common import vocabulary_hits
from tagpulse.sources import dictionaries as D
from tagpulse.sources import logs as L
from tagpulse.sources import pages as P
from tagpulse.session import fresh_dir
from tagpulse.sources.tables import load_inputs, read_table


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


# Sources -------------------------------------------------------------------

def _log_table(spark: SparkSession, base_dir: str, status: str) -> DataFrame:
    out = fresh_dir(spark, "log-lines")
    L.write_log_tables(spark, *_t(spark, base_dir, "log_lines"), out)
    return L.read_log_table(spark, out, status)


def parse_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the log as parsed and quarantined lines, and return the parsed ones."""
    return _log_table(spark, base_dir, L.PARSED)


def quarantine_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the log as parsed and quarantined lines, and return the quarantined ones."""
    return _log_table(spark, base_dir, L.QUARANTINED)


def split_tsv_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.split_tsv_fields(*_t(spark, base_dir, "tag_lines", "city_lines"))


def load_tag_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.load_tag_dictionary(*_t(spark, base_dir, "tag_lines"))


def load_city_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.load_city_dictionary(*_t(spark, base_dir, "city_lines"))


def quarantine_dictionary_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.quarantine_dictionary_lines(*_t(spark, base_dir, "tag_lines", "city_lines"))


def keyword_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.keyword_vocabulary(*_t(spark, base_dir, "tag_lines"))


def flatten_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.flatten_search_pages(*_t(spark, base_dir, "search_pages"))


def flatten_attendee_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.flatten_attendee_pages(*_t(spark, base_dir, "attendee_pages"))


def quarantine_bad_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the pages as good and quarantined ones, and return the quarantined ones."""
    out = fresh_dir(spark, "pages")
    search_pages, attendee_pages = _t(spark, base_dir, "search_pages", "attendee_pages")
    P.write_page_tables(spark, out, search_pages=search_pages, attendee_pages=attendee_pages)
    return P.read_quarantined_pages(spark, out)


# Log reports ---------------------------------------------------------------

def enriched_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.enriched_log_lines(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def daily_city_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_city_keywords(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def daily_keywords_without_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_city_keywords(*_t(spark, base_dir, "log_lines", "tag_lines"), None)


def keywords_for_one_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.keywords_for_one_day(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def keyword_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.keyword_sets_report(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


# Event reports -------------------------------------------------------------

def normalize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.normalize_events(P.flatten_search_pages(*_t(spark, base_dir, "search_pages")))


def events_for_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocabulary_hits(*_t(spark, base_dir, "search_pages", "tag_lines"))


def visitor_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.visitor_totals_report(*_t(spark, base_dir, "search_pages", "tag_lines"))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.word_counts_report(*_t(spark, base_dir, "search_pages", "tag_lines"))


def word_counts_nonempty(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.word_counts_report(*_t(spark, base_dir, "search_pages", "tag_lines"), drop_empty=True)


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_words_report(*_t(spark, base_dir, "search_pages", "tag_lines"))


def event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.event_summary(*_t(spark, base_dir, "search_pages", "tag_lines"))


def event_summary_minute_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.event_summary(*_t(spark, base_dir, "search_pages", "tag_lines"), day_style="minute")


# Attendee reports ----------------------------------------------------------

def event_attendees(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.event_attendees_report(*_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"))


def attendee_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.attendee_ranking(*_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"))


def attendee_ranking_distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.attendee_ranking(
        *_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"), distinct_events=True
    )


# Log activity --------------------------------------------------------------

def city_day_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.city_day_line_counts(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def keyword_day_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.keyword_day_line_counts(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def top_keywords_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.top_keywords_per_city(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def trending_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.trending_keywords(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def city_keyword_active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.city_keyword_active_days(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def new_keywords_per_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.new_keywords_per_city_day(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def hourly_city_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.hourly_city_line_counts(*_t(spark, base_dir, "log_lines", "city_lines"))


def untagged_line_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.untagged_line_share(*_t(spark, base_dir, "log_lines", "tag_lines"))


def unknown_city_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.unknown_city_ids(*_t(spark, base_dir, "log_lines", "city_lines"))


def repeated_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.repeated_log_lines(*_t(spark, base_dir, "log_lines"))


def late_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.late_log_lines(*_t(spark, base_dir, "log_lines"))


def file_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return LA.file_arrival_lag(*_t(spark, base_dir, "log_lines"))


# Dictionary quality --------------------------------------------------------

def dictionary_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return DQ.dictionary_id_conflicts(*_t(spark, base_dir, "tag_lines"))


def overridden_only_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return DQ.overridden_only_keywords(*_t(spark, base_dir, "tag_lines"))


def keyword_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return DQ.keyword_variant_groups(*_t(spark, base_dir, "tag_lines"))


def keyword_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return DQ.keyword_cooccurrence(*_t(spark, base_dir, "tag_lines"))


# Event analytics -----------------------------------------------------------

def keyword_event_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return EA.keyword_event_stats(*_t(spark, base_dir, "search_pages", "tag_lines"))


def city_day_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return EA.city_day_events(*_t(spark, base_dir, "search_pages", "tag_lines"))


def event_keyword_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return EA.event_keyword_fanout(*_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"))


def description_word_event_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return EA.description_word_event_frequency(*_t(spark, base_dir, "search_pages", "tag_lines"))


def paging_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    return EA.paging_repeats(*_t(spark, base_dir, "search_pages"))


def search_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return EA.search_coverage(*_t(spark, base_dir, "tag_lines", "search_pages"))


def event_city_dictionary_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return EA.event_city_dictionary_match(*_t(spark, base_dir, "search_pages", "tag_lines", "city_lines"))


def log_event_keyword_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return EA.log_event_keyword_matches(
        *_t(spark, base_dir, "log_lines", "tag_lines", "city_lines", "search_pages")
    )


def event_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.event_audience(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines", "search_pages"))


def campaign_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return CA.campaign_keywords(*_t(spark, base_dir, "log_lines", "tag_lines"))


def visitor_event_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return CA.visitor_event_suggestions(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines", "search_pages"))


def nearest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return NE.nearest_events(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines", "search_pages"))


def event_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store both snapshots' good pages as one history, one after the other, and return all versions."""
    out = fresh_dir(spark, "event-history")
    earlier, later = _t(spark, base_dir, "search_pages", "later_search_pages")
    P.write_page_tables(spark, f"{out}/pages", earlier=earlier, later=later)
    for number, source in enumerate(("earlier", "later")):
        H.add_snapshot(spark, P.read_good_pages(spark, f"{out}/pages", source, "keyword"), f"{out}/history", number)
    return H.event_versions(H.read_history(spark, f"{out}/history"))


def event_summary_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store both snapshots' pages as good and quarantined ones, and compare the summaries of the good ones."""
    out = fresh_dir(spark, "snapshots")
    earlier, later, tag_lines = _t(spark, base_dir, "search_pages", "later_search_pages", "tag_lines")
    P.write_page_tables(spark, out, earlier=earlier, later=later)
    return SN.event_summary_delta(*(P.read_good_pages(spark, out, s, "keyword") for s in ("earlier", "later")), tag_lines)


# Attendee analytics --------------------------------------------------------

def attendee_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return AA.attendee_name_conflicts(*_t(spark, base_dir, "attendee_pages"))


def events_without_attendees(spark: SparkSession, base_dir: str) -> DataFrame:
    return AA.events_without_attendees(*_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"))


def attendance_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return AA.attendance_gaps(*_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"))


def user_keyword_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return AA.user_keyword_affinity(*_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"))


def city_attendee_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return AA.city_attendee_reach(*_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"))


def similar_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.similar_events(*_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines"))


def attendee_event_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return AA.attendee_event_components(
        spark, *_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines")
    )


# Approximate ---------------------------------------------------------------

def approx_distinct_keywords_per_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_distinct_keywords_per_city_day(*_t(spark, base_dir, "log_lines", "tag_lines", "city_lines"))


def approx_distinct_attendees_per_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_distinct_attendees_per_keyword(
        *_t(spark, base_dir, "search_pages", "attendee_pages", "tag_lines")
    )


def approx_top_description_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_top_description_words(*_t(spark, base_dir, "search_pages", "tag_lines"))


def approx_attendance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_attendance_quantiles(*_t(spark, base_dir, "search_pages", "tag_lines"))


# Runs that write -----------------------------------------------------------

def run_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all three reports into a fresh folder under the shared folder."""
    return RUN.run_reports(spark, load_inputs(spark, base_dir), fresh_dir(spark, "reports"))


def merge_daily_city_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the log file by file, by arrival day, into a fresh stored table."""
    log_lines, tag_lines, city_lines = _t(spark, base_dir, "log_lines", "tag_lines", "city_lines")
    return MERGE.merge_by_arrival_day(
        spark, log_lines, tag_lines, city_lines, fresh_dir(spark, "daily-keywords")
    )


def forget_attendees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the attendee pages without people who are listed under several names, and return the remaining entries."""
    store = ER.forget_people_with_two_names(spark, *_t(spark, base_dir, "attendee_pages"), fresh_dir(spark, "attendee-pages"))
    return P.flatten_attendee_pages(store).select("event_id", "page", "user_id", "user_name")


# Learning ------------------------------------------------------------------

def attendance_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return ML.attendance_model(*_t(spark, base_dir, "search_pages", "tag_lines"))


def keyword_topic_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return ML.keyword_topics(*_t(spark, base_dir, "search_pages", "tag_lines"))


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quarantine_summary(load_inputs(spark, base_dir))
