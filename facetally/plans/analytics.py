"""Word counts, lookups, co-grouping and statistics over the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetally.operators import lookups, stats, text
from facetally.operators.cogroup import cogroup
from facetally.sources.tables import read_table


def count_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over every line of ``text_lines``."""
    return text.count_words(read_table(spark, folder, "text_lines"), "value")


def word_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of ``text_lines`` rendered as 'word: count' lines."""
    return text.word_count_lines(count_words(spark, folder))


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the text of every ``documents`` row."""
    return text.count_words(read_table(spark, folder, "documents"), "text")


def list_likelihood_names(spark: SparkSession, folder: str) -> DataFrame:
    """The stored likelihood lookup rows as they are."""
    return read_table(spark, folder, "likelihood_names").select("likelihood_value", "likelihood_name")


def likelihood_name_list(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood lookup as one sorted list of distinct pairs."""
    return lookups.likelihood_name_list(read_table(spark, folder, "likelihood_names"))


def cogroup_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Emails and phones per exact person name."""
    return cogroup(
        {
            "emails": (read_table(spark, folder, "contact_emails"), "name", "email"),
            "phones": (read_table(spark, folder, "contact_phones"), "name", "phone"),
        },
        key="name",
    )


def customer_supplier_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and supplier keys per nation key."""
    return cogroup(
        {
            "customers": (read_table(spark, folder, "customer"), "c_nationkey", "c_custkey"),
            "suppliers": (read_table(spark, folder, "supplier"), "s_nationkey", "s_suppkey"),
        },
        key="nationkey",
    )


def lineitem_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of quantity and extended price per return flag."""
    return stats.column_profile(
        read_table(spark, folder, "lineitem"), ["l_quantity", "l_extendedprice"], group_by=["l_returnflag"]
    )


def lineitem_pair_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Covariance and correlation of quantity against extended price per return flag."""
    return stats.pair_profile(
        read_table(spark, folder, "lineitem"), "l_quantity", "l_extendedprice", group_by=["l_returnflag"]
    )


# DuckDB SQL, over views named as the tables, stating what the jobs above return.

COUNT_WORDS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS word FROM text_lines) w GROUP BY word
"""

WORD_COUNT_LINES_SQL = f"SELECT word || ': ' || count AS line FROM ({COUNT_WORDS_SQL}) c"

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM documents) w GROUP BY word
"""

LIST_LIKELIHOOD_NAMES_SQL = "SELECT likelihood_value, likelihood_name FROM likelihood_names"

LIKELIHOOD_NAME_LIST_SQL = """
SELECT coalesce((SELECT list({'likelihood_value': likelihood_value, 'likelihood_name': likelihood_name}
                             ORDER BY likelihood_value NULLS FIRST, likelihood_name NULLS FIRST)
                 FROM (SELECT DISTINCT likelihood_value, likelihood_name FROM likelihood_names) d), []) AS names
"""

COGROUP_CONTACTS_SQL = """
WITH e AS (SELECT name, list(email ORDER BY email) FILTER (WHERE email IS NOT NULL) AS emails
           FROM contact_emails GROUP BY name),
p AS (SELECT name, list(phone ORDER BY phone) FILTER (WHERE phone IS NOT NULL) AS phones
      FROM contact_phones GROUP BY name)
SELECT CASE WHEN e.name IS NOT NULL OR p.name IS NOT NULL THEN coalesce(e.name, p.name) END AS name,
       coalesce(e.emails, []) AS emails, coalesce(p.phones, []) AS phones
FROM e FULL JOIN p ON e.name IS NOT DISTINCT FROM p.name
"""

CUSTOMER_SUPPLIER_COGROUP_SQL = """
WITH c AS (SELECT c_nationkey AS k, list(c_custkey ORDER BY c_custkey) FILTER (WHERE c_custkey IS NOT NULL) AS l
           FROM customer GROUP BY c_nationkey),
s AS (SELECT s_nationkey AS k, list(s_suppkey ORDER BY s_suppkey) FILTER (WHERE s_suppkey IS NOT NULL) AS l
      FROM supplier GROUP BY s_nationkey)
SELECT CAST(coalesce(c.k, s.k) AS INTEGER) AS nationkey, coalesce(c.l, []) AS customers, coalesce(s.l, []) AS suppliers
FROM c FULL JOIN s ON c.k IS NOT DISTINCT FROM s.k
"""

LINEITEM_COLUMN_PROFILE_SQL = """
WITH l AS (SELECT l_returnflag, 'l_quantity' AS "column", CAST(l_quantity AS DOUBLE) AS x FROM lineitem
           UNION ALL SELECT l_returnflag, 'l_extendedprice', CAST(l_extendedprice AS DOUBLE) FROM lineitem)
SELECT l_returnflag, "column", count(x) AS count, avg(x) AS mean, median(x) AS median, stddev_pop(x) AS stddev,
       CASE WHEN stddev_pop(x) <> 0 THEN kurtosis_pop(x) + 3 END AS kurtosis
FROM l GROUP BY l_returnflag, "column"
"""

LINEITEM_PAIR_PROFILE_SQL = """
SELECT l_returnflag, count(*) AS count, avg(x) AS mean_x, avg(y) AS mean_y, stddev_pop(x) AS stddev_x,
       stddev_pop(y) AS stddev_y, covar_pop(x, y) AS covariance,
       CASE WHEN stddev_pop(x) <> 0 AND stddev_pop(y) <> 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END
         AS correlation
FROM (SELECT l_returnflag, CAST(l_quantity AS DOUBLE) AS x, CAST(l_extendedprice AS DOUBLE) AS y FROM lineitem
      WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL) t
GROUP BY l_returnflag
"""
