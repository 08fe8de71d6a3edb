"""Quality analyses of the tags dictionary.

Repeated ids, keywords that only losing lines hold, spelling variants of one
keyword and keyword co-occurrence within the effective lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.unicode import nfc
from tagpulse.sources import dictionaries as D
from tagpulse.sources.dictionaries import keyword_vocabulary, load_tag_dictionary, tag_entries
from tagpulse.sources.sqltext import with_ctes


def _winning_items(dictionary: DataFrame) -> DataFrame:
    return dictionary.select("tags_id", F.explode("keywords").alias("keyword")).distinct()


def _losing_items(tag_lines: DataFrame) -> DataFrame:
    """Distinct ``(tags_id, keyword)`` of lines that lose to a later line of their id."""
    entries = tag_entries(tag_lines)
    winners = entries.groupBy("tags_id").agg(F.max("line_no").alias("_win"))
    losing = entries.join(winners, "tags_id").where(F.col("line_no") != F.col("_win"))
    return losing.select("tags_id", F.explode("keywords").alias("keyword")).distinct()


def dictionary_id_conflicts(tag_lines: DataFrame) -> DataFrame:
    """Tags ids on two or more usable lines, with the keywords the losers add."""
    entries = tag_entries(tag_lines)
    stats = (
        entries.groupBy("tags_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("keywords").alias("n_lists"),
            F.max("line_no").alias("winner_line_no"),
            F.max_by("keywords", "line_no").alias("_winner"),
        )
        .where(F.col("n_lines") >= 2)
    )
    winner_items = stats.select("tags_id", F.explode("_winner").alias("keyword"))
    lost = (
        _losing_items(tag_lines)
        .join(stats.select("tags_id"), "tags_id", "left_semi")
        .join(winner_items, ["tags_id", "keyword"], "left_anti")
        .groupBy("tags_id")
        .agg(F.sort_array(F.collect_list("keyword")).alias("lost_keywords"))
    )
    return stats.join(lost, "tags_id", "left").select(
        "tags_id",
        "n_lines",
        "n_lists",
        "winner_line_no",
        F.coalesce("lost_keywords", F.array().cast("array<string>")).alias("lost_keywords"),
    )


def overridden_only_keywords(tag_lines: DataFrame) -> DataFrame:
    """Vocabulary keywords held by no winning list, with the ids whose losers hold them."""
    winning = _winning_items(load_tag_dictionary(tag_lines)).select("keyword").distinct()
    return (
        _losing_items(tag_lines)
        .join(winning, "keyword", "left_anti")
        .groupBy("keyword")
        .agg(F.count_distinct("tags_id").alias("tags_ids"))
    )


def keyword_variant_groups(tag_lines: DataFrame) -> DataFrame:
    """Vocabulary keywords equal after NFC, trimming spaces and lower-casing."""
    vocab = keyword_vocabulary(tag_lines).withColumn("norm", F.lower(F.trim(nfc("keyword"))))
    groups = (
        vocab.groupBy("norm")
        .agg(F.sort_array(F.collect_list("keyword")).alias("variants"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
    )
    members = groups.select("norm", F.explode("variants").alias("keyword"))
    holders = (
        members.join(_winning_items(load_tag_dictionary(tag_lines)), "keyword")
        .groupBy("norm")
        .agg(F.count_distinct("tags_id").alias("tags_ids"))
    )
    return groups.join(holders, "norm", "left").select(
        "norm", "variants", F.coalesce("tags_ids", F.lit(0)).cast("bigint").alias("tags_ids")
    )


def keyword_cooccurrence(tag_lines: DataFrame) -> DataFrame:
    """Pairs of different keywords sharing a winning list, with the number of such lists.

    Each list's distinct items are sorted; a row is made for each item with the
    items after it, and then for each of those, so no cell holds all pairs of a
    list and no join is needed.
    """
    items = load_tag_dictionary(tag_lines).select(F.array_sort(F.array_distinct("keywords")).alias("items"))
    firsts = items.select("items", F.posexplode("items").alias("at", "keyword_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return firsts.select("keyword_a", F.explode(later).alias("keyword_b")).groupBy("keyword_a", "keyword_b").agg(
        F.count(F.lit(1)).alias("tags_ids")
    )


# Reference SQL -------------------------------------------------------------

_LOSING_CTE = """
losing_items AS (
  SELECT DISTINCT e.tags_id, unnest(e.keywords) AS keyword
  FROM tag_entries e JOIN tag_dictionary d ON e.tags_id = d.tags_id
  WHERE e.line_no <> d.line_no),
winning_items AS (
  SELECT DISTINCT tags_id, unnest(keywords) AS keyword FROM tag_dictionary)"""

_DICT = (D.TAG_ENTRIES_CTE, D.TAG_DICTIONARY_CTE)

DICTIONARY_ID_CONFLICTS_SQL = with_ctes(*_DICT, _LOSING_CTE) + """
SELECT d.tags_id, d.n_lines,
       (SELECT count(DISTINCT e.keywords) FROM tag_entries e WHERE e.tags_id = d.tags_id) AS n_lists,
       d.line_no AS winner_line_no,
       coalesce((SELECT list_sort(list(l.keyword)) FROM losing_items l
                 WHERE l.tags_id = d.tags_id
                   AND l.keyword NOT IN (SELECT w.keyword FROM winning_items w WHERE w.tags_id = d.tags_id)),
                []) AS lost_keywords
FROM tag_dictionary d WHERE d.n_lines >= 2"""

OVERRIDDEN_ONLY_KEYWORDS_SQL = with_ctes(*_DICT, _LOSING_CTE) + """
SELECT keyword, count(DISTINCT tags_id) AS tags_ids FROM losing_items
WHERE keyword NOT IN (SELECT keyword FROM winning_items)
GROUP BY keyword"""

KEYWORD_VARIANT_GROUPS_SQL = with_ctes(*_DICT, D.VOCABULARY_CTE, _LOSING_CTE) + """
SELECT g.norm, g.variants,
       (SELECT count(DISTINCT w.tags_id) FROM winning_items w WHERE list_contains(g.variants, w.keyword))
         AS tags_ids
FROM (SELECT lower(trim(nfc_normalize(keyword), ' ')) AS norm, list_sort(list(keyword)) AS variants
      FROM vocabulary GROUP BY 1 HAVING count(*) >= 2) g"""

KEYWORD_COOCCURRENCE_SQL = with_ctes(*_DICT, _LOSING_CTE) + """
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS tags_ids
FROM winning_items a JOIN winning_items b ON a.tags_id = b.tags_id AND a.keyword < b.keyword
GROUP BY 1, 2"""
