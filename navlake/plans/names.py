"""Find catalogue schemes by names that are written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.sources.tables import read_table


def name_words(name: Column | str) -> Column:
    """The distinct words of a name in lower case, sorted; words are runs of letters and digits."""
    found = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, F.lower)))


def _rare_words(names: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """(words, size, word, place) for the rarest words of each set, as many as leave too few others for a match.

    Two sets that share ``least`` of their words share one of these.
    """
    ranked = (names.select("words", F.explode("words").alias("word")).join(counts, "word", "left")
              .groupBy("words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "word"))).alias("ranked")))
    size = F.size("words")
    rarest = F.slice("ranked", F.lit(1), (size - F.ceil(size * least) + 1).cast("int"))
    return ranked.select("words", size.alias("size"), F.posexplode(rarest).alias("place", "found")).select("words", "size", "place", "found.word")


def match_names(names: DataFrame, catalogue: DataFrame, least: float = 0.5) -> DataFrame:
    """Per distinct scheme_name of ``names``: the scheme_code of the most similar catalogue name, similarity and matches.

    Similarity is the share of words in both names among those in either; below ``least`` nothing
    matches. Of equally similar schemes the lowest code is given, and ``matches`` counts them. Names with
    equal words are compared once, and other names only with those that share a rare word.
    """
    sought = names.where("scheme_name IS NOT NULL").select("scheme_name").distinct().withColumn("words", name_words("scheme_name"))
    offered = (catalogue.select(name_words("scheme_name").alias("words"), "scheme_code").where("size(words) > 0")
               .groupBy("words").agg(F.min("scheme_code").alias("scheme_code"), F.count("*").alias("matches")))
    wanted = sought.select("words").where("size(words) > 0").distinct()
    equal = wanted.join(offered, "words").select("words", F.lit(1.0).alias("similarity"), "matches", "scheme_code")

    counts = offered.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("names"))
    one = _rare_words(wanted.join(offered, "words", "left_anti"), counts, least)
    other = _rare_words(offered, counts, least).toDF("other_words", "other_size", "other_place", "word")
    # From the first shared word on, both names must still have enough words to share.
    enough = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) * (1 + least) >= (F.col("size") + F.col("other_size")) * least - 1e-9
    pairs = one.join(other, "word").where(enough).select("words", "other_words").distinct()
    both = F.size(F.array_intersect("words", "other_words"))
    similar = (pairs.withColumn("similarity", both / (F.size("words") + F.size("other_words") - both)).where(F.col("similarity") >= least)
               .join(offered.withColumnRenamed("words", "other_words"), "other_words")
               .groupBy("words", "similarity").agg(F.sum("matches").alias("matches"), F.min("scheme_code").alias("scheme_code"))
               .groupBy("words").agg(F.max(F.struct("similarity", "matches", "scheme_code")).alias("best")).select("words", "best.*"))
    return (sought.join(equal.unionByName(similar), "words", "left")
            .select("scheme_name", "scheme_code", "similarity", F.coalesce("matches", F.lit(0)).alias("matches")))


def match_fund_names(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue scheme for every name in the scheme metadata."""
    return match_names(read_table(spark, root, "scheme_metadata"), read_table(spark, root, "schemes"))


MATCH_FUND_NAMES_SQL = r"""
WITH names AS (
    SELECT scheme_name, list_distinct(regexp_extract_all(lower(scheme_name), '[\p{L}\p{Nd}]+')) AS words
    FROM (SELECT DISTINCT scheme_name FROM scheme_metadata WHERE scheme_name IS NOT NULL)
),
offers AS (
    SELECT scheme_code, list_distinct(regexp_extract_all(lower(scheme_name), '[\p{L}\p{Nd}]+')) AS words
    FROM schemes WHERE scheme_name IS NOT NULL
),
pairs AS (
    SELECT scheme_name, scheme_code, shared / (a + b - shared) AS similarity
    FROM (SELECT n.scheme_name, o.scheme_code, len(list_intersect(n.words, o.words)) AS shared, len(n.words) AS a, len(o.words) AS b
          FROM names n, offers o)
    WHERE shared > 0 AND 2 * shared >= a + b - shared
),
best AS (
    SELECT scheme_name, min(scheme_code) AS scheme_code, similarity, count(*) AS matches FROM pairs
    GROUP BY scheme_name, similarity
    QUALIFY row_number() OVER (PARTITION BY scheme_name ORDER BY similarity DESC) = 1
)
SELECT scheme_name, scheme_code, similarity, coalesce(matches, 0) AS matches FROM names LEFT JOIN best USING (scheme_name)
"""
