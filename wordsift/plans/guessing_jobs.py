"""Jobs on what an attacker gains from known values, with the DuckDB statement of each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordsift.operators import guessing, policies, triage, values
from wordsift.plans.jobs import PASS_SQL, POLICY_CHECKS_SQL, corpus_of, values_of
from wordsift.plans.sql_rules import CORPUS_CTE
from wordsift.sources import tables

COUNTS_CTE = "counts AS (SELECT value, count(*) AS n FROM corpus WHERE value IS NOT NULL GROUP BY value)"
PUBLIC_SQL = "sha1(value) IN (SELECT lower(sha1) FROM breached_values)"


def guess_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of lines opened by the 1, 10, 100... likeliest guesses."""
    return guessing.guess_coverage(values_of(spark, root))


GUESS_COVERAGE_SQL = f"""WITH {CORPUS_CTE}, {COUNTS_CTE},
ranked AS (SELECT n, row_number() OVER (ORDER BY n DESC) AS place FROM counts),
steps AS (SELECT CAST(pow(10, i) AS BIGINT) AS guesses FROM range(19) t(i))
SELECT guesses, CAST(sum(n) AS BIGINT) AS n_lines, sum(n) / (SELECT sum(n) FROM counts) AS share,
       CAST(min(n) AS BIGINT) AS min_count
FROM steps JOIN ranked ON place <= guesses
WHERE guesses = 1 OR guesses / 10 < (SELECT count(*) FROM counts) GROUP BY guesses"""


def breached_share_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source list and overall, lines and values that earlier breaches made public."""
    return guessing.breached_share_by_source(corpus_of(spark, root, "source_id", "value"), tables.read_breached(spark, root))


BREACHED_SHARE_BY_SOURCE_SQL = f"""WITH {CORPUS_CTE},
flagged AS (SELECT source_id, value, {PUBLIC_SQL} AS public FROM corpus WHERE value IS NOT NULL)
SELECT source_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count_if(public) AS BIGINT) AS n_public,
       CASE WHEN count(*) > 0 THEN count_if(public) / count(*) END AS share,
       CAST(count(DISTINCT value) AS BIGINT) AS n_values,
       CAST(count(DISTINCT value) FILTER (public) AS BIGINT) AS n_public_values
FROM flagged GROUP BY GROUPING SETS ((source_id), ())"""


def policy_guess_resistance(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate policy, passing lines that public values or a thousand guesses still open."""
    return policies.policy_guess_resistance(values_of(spark, root), tables.read_breached(spark, root),
                                            policies.load_policies(tables.read_policies(spark, root)))


POLICY_GUESS_RESISTANCE_SQL = f"""WITH {CORPUS_CTE}, {POLICY_CHECKS_SQL.replace("c.source_id,", "c.value, c.source_id,")},
passing AS (SELECT policy_id, value, count(*) AS n, {PUBLIC_SQL} AS public FROM checks WHERE {PASS_SQL} GROUP BY policy_id, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY n DESC) AS place FROM passing),
figures AS (SELECT policy_id, sum(n) AS n_pass, coalesce(sum(n) FILTER (public), 0) AS n_public,
                   sum(n) FILTER (place <= 1000) AS n_guessed FROM ranked GROUP BY policy_id)
SELECT p.policy_id, p.name, CAST(coalesce(n_pass, 0) AS BIGINT) AS n_pass, CAST(coalesce(n_public, 0) AS BIGINT) AS n_public,
       n_public / n_pass AS public_share, CAST(coalesce(n_guessed, 0) AS BIGINT) AS n_guessed, n_guessed / n_pass AS guessed_share
FROM policy_candidates p LEFT JOIN figures USING (policy_id)"""


def segment_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The letter, digit and other runs that values are built from, with frequencies."""
    return guessing.segment_dictionary(values_of(spark, root))


SEGMENT_DICTIONARY_SQL = f"""WITH {CORPUS_CTE},
runs AS (SELECT line_id, unnest(regexp_extract_all(value, '[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+')) AS segment FROM corpus),
counts AS (SELECT segment, CASE WHEN regexp_matches(segment, '^[A-Za-z]') THEN 'letter'
                                WHEN regexp_matches(segment, '^[0-9]') THEN 'digit' ELSE 'other' END AS kind,
                  CAST(length(segment) AS INTEGER) AS len, count(*) AS n, count(DISTINCT line_id) AS n_lines
           FROM runs GROUP BY segment)
SELECT segment, kind, len, CAST(n AS BIGINT) AS n, CAST(n_lines AS BIGINT) AS n_lines,
       n / sum(n) OVER (PARTITION BY kind, len) AS share FROM counts"""


def value_predictability(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct value and how surprising its sequence of characters is, in bits."""
    return guessing.value_predictability(values_of(spark, root))


VALUE_PREDICTABILITY_SQL = f"""WITH {CORPUS_CTE}, {COUNTS_CTE},
pairs AS (SELECT value, n, unnest(list_transform(range(length(value) + 1), lambda i: {{
                   'a': CASE WHEN i = 0 THEN '' ELSE substring(value, i, 1) END, 'b': substring(value, i + 1, 1)}})) AS p FROM counts),
seen AS (SELECT p, sum(n) AS c FROM pairs GROUP BY p),
surprise AS (SELECT p, log2(sum(c) OVER (PARTITION BY p.a) / c) AS bits FROM seen)
SELECT value, CAST(n AS BIGINT) AS n, CAST(length(value) AS INTEGER) AS len, sum(bits) AS bits
FROM pairs JOIN surprise USING (p) GROUP BY value, n"""


def date_like_values_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Values that are calendar dates, per layout and the year that it gives them."""
    return values.date_like_values_by_year(values_of(spark, root))


DATE_LIKE_VALUES_BY_YEAR_SQL = f"""WITH {CORPUS_CTE},
digits AS (SELECT value, value[1:2] AS a, value[3:4] AS b, value[5:6] AS c, value[7:8] AS d FROM corpus
           WHERE regexp_full_match(value, '[0-9]{{6}}([0-9]{{2}})?')),
texts AS (SELECT value, 'ddmmyyyy' AS layout, c || d || '-' || b || '-' || a AS text FROM digits WHERE d <> ''
          UNION ALL SELECT value, 'mmddyyyy', c || d || '-' || a || '-' || b FROM digits WHERE d <> ''
          UNION ALL SELECT value, 'yyyymmdd', a || b || '-' || c || '-' || d FROM digits WHERE d <> ''
          UNION ALL SELECT value, 'ddmmyy', if(c < '30', '20', '19') || c || '-' || b || '-' || a FROM digits WHERE d = ''
          UNION ALL SELECT value, 'mmddyy', if(c < '30', '20', '19') || c || '-' || a || '-' || b FROM digits WHERE d = ''
          UNION ALL SELECT value, 'yymmdd', if(a < '30', '20', '19') || a || '-' || b || '-' || c FROM digits WHERE d = ''),
dates AS (SELECT value, layout, year(TRY_CAST(text AS DATE)) AS year FROM texts)
SELECT CAST(year AS INTEGER) AS year, layout, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM dates WHERE year BETWEEN 1900 AND 2029 GROUP BY year, layout"""


def triage_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Per received file, how many of its values are new to the corpus and to earlier breaches."""
    return triage.triage_new_files(tables.read_files(spark, root), tables.read_sources(spark, root),
                                   tables.read_lines(spark, root), tables.read_breached(spark, root))
