"""Every analysis as a job over a folder of received tables.

Each job takes a SparkSession and the folder holding the tables
(``dump_lines``, ``dump_files``, ``dump_sources``, ``screen_patterns``,
``policy_candidates`` as Parquet) and returns a DataFrame.  Jobs that persist
results write them under a fresh folder inside the session's shared checkpoint
folder and return what they wrote.

Where a job's result can be stated exactly in SQL, the statement for DuckDB is
kept beside it as ``<JOB>_SQL``, over views named like the tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.operators import (catalog, characters, deliveries, frequent, lengths, patterns, policies,
                                screening, values, words)
from wordsift.plans import report, storage
from wordsift.plans.sql_rules import CORPUS_CTE, RULE_SQL, rule_funnel, rule_union
from wordsift.sources import corpus as corpus_ops
from wordsift.sources import files as raw_files
from wordsift.sources import tables
from wordsift.streaming import alerts as alert_streams
from wordsift.streaming import breaches as breach_streams
from wordsift.streaming import files as file_streams
from wordsift.streaming import lines as line_streams
from wordsift.functions.rules import POLICY_PATH, RULE_NAMES


def lines_of(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_lines(spark, root)


def corpus_of(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """One row per ``line_id`` with the given columns (``line_id`` always included)."""
    return corpus_ops.distinct_lines(lines_of(spark, root), *cols)


def values_of(spark: SparkSession, root: str) -> DataFrame:
    return corpus_of(spark, root, "value")


# ---------------------------------------------------------------- corpus and filters

def load_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated corpus table and return it."""
    corpus = corpus_ops.corpus(lines_of(spark, root))
    return storage.write_table(corpus, storage.new_folder(spark, "corpus"))


LOAD_CORPUS_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, source_id, batch_id, line_no, value FROM corpus"""


def corpus_as_of(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    return corpus_ops.corpus_as_of(lines_of(spark, root), cutoff)


CORPUS_AS_OF_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, source_id, batch_id, line_no, value FROM corpus
WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'"""


def head_lines(spark: SparkSession, root: str, n: int = 1_000_000) -> DataFrame:
    return corpus_ops.head_lines(lines_of(spark, root), n)


HEAD_LINES_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, value FROM corpus ORDER BY line_id LIMIT 1000000"""


def sample_lines(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    return corpus_ops.sample_lines(lines_of(spark, root), fraction)


def with_length(spark: SparkSession, root: str) -> DataFrame:
    return lengths.with_length(values_of(spark, root))


WITH_LENGTH_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, value, CAST(length(value) AS INTEGER) AS len FROM corpus"""


def filter_max_length(spark: SparkSession, root: str, cap: int = 16) -> DataFrame:
    return lengths.filter_max_length(values_of(spark, root), cap)


FILTER_MAX_LENGTH_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, value, CAST(length(value) AS INTEGER) AS len FROM corpus WHERE length(value) <= 16"""


def filter_length_equals(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    return lengths.filter_length_equals(values_of(spark, root), n)


FILTER_LENGTH_EQUALS_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, value FROM corpus WHERE length(value) = 8"""


def filter_contains(spark: SparkSession, root: str, word: str = "love") -> DataFrame:
    return corpus_ops.filter_contains(values_of(spark, root), word)


FILTER_CONTAINS_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, value FROM corpus WHERE contains(value, 'love')"""


def filter_regex(spark: SparkSession, root: str, pattern: str = "(19|20)[0-9]{2}$") -> DataFrame:
    corpus = corpus_ops.corpus(lines_of(spark, root))
    return corpus_ops.filter_regex(corpus, pattern)


FILTER_REGEX_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, source_id, batch_id, line_no, value FROM corpus
WHERE regexp_matches(value, '(19|20)[0-9]{{2}}(?:\\r\\n|[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}])?$')"""


# ---------------------------------------------------------------- lengths

def length_stats(spark: SparkSession, root: str) -> DataFrame:
    return lengths.length_stats(values_of(spark, root))


LENGTH_STATS_SQL = f"""WITH {CORPUS_CTE}
SELECT CAST(count(value) AS BIGINT) AS n_lines, CAST(min(length(value)) AS INTEGER) AS min_len,
       CAST(max(length(value)) AS INTEGER) AS max_len, avg(length(value)) AS avg_len,
       stddev_samp(length(value)) AS stddev_len
FROM corpus"""


def length_stats_by_source(spark: SparkSession, root: str) -> DataFrame:
    return lengths.length_stats_by_source(corpus_of(spark, root, "source_id", "value"))


LENGTH_STATS_BY_SOURCE_SQL = f"""WITH {CORPUS_CTE}
SELECT source_id, CAST(count(value) AS BIGINT) AS n_lines, CAST(min(length(value)) AS INTEGER) AS min_len,
       CAST(max(length(value)) AS INTEGER) AS max_len, avg(length(value)) AS avg_len,
       stddev_samp(length(value)) AS stddev_len
FROM corpus GROUP BY source_id"""


def length_median(spark: SparkSession, root: str) -> DataFrame:
    return lengths.length_median(values_of(spark, root), accuracy=1000)


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return lengths.approx_length_quantiles(values_of(spark, root), accuracy=1000)


def length_extremes(spark: SparkSession, root: str) -> DataFrame:
    return lengths.length_extremes(values_of(spark, root))


LENGTH_EXTREMES_SQL = f"""WITH {CORPUS_CTE}
SELECT arg_min(line_id, (length(value), line_id)) AS shortest_line_id,
       arg_min(value, (length(value), line_id)) AS shortest,
       arg_min(line_id, (-length(value), line_id)) AS longest_line_id,
       arg_min(value, (-length(value), line_id)) AS longest
FROM corpus WHERE value IS NOT NULL"""


def length_histogram(spark: SparkSession, root: str, cap: int = 16) -> DataFrame:
    return lengths.length_histogram(values_of(spark, root), cap)


LENGTH_HISTOGRAM_SQL = f"""WITH {CORPUS_CTE},
counts AS (SELECT length(value) AS len, count(*) AS n FROM corpus WHERE length(value) <= 16 GROUP BY 1),
axis AS (SELECT unnest(range(min(len), max(len) + 1)) AS len FROM counts)
SELECT CAST(axis.len AS INTEGER) AS len, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM axis LEFT JOIN counts USING (len)"""


def length_box(spark: SparkSession, root: str, cap: int = 16) -> DataFrame:
    return lengths.length_box(values_of(spark, root), cap)


LENGTH_BOX_SQL = f"""WITH {CORPUS_CTE},
lens AS (SELECT length(value) AS len FROM corpus WHERE length(value) <= 16),
q AS (SELECT quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.5) AS median,
             quantile_cont(len, 0.75) AS q3 FROM lens)
SELECT CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3,
       CAST(least((SELECT min(len) FROM lens WHERE len >= q1 - 1.5 * (q3 - q1)), q1) AS DOUBLE) AS whisker_lo,
       CAST(greatest((SELECT max(len) FROM lens WHERE len <= q3 + 1.5 * (q3 - q1)), q3) AS DOUBLE) AS whisker_hi
FROM q"""


def length_outliers(spark: SparkSession, root: str, cap: int = 16) -> DataFrame:
    return lengths.length_outliers(values_of(spark, root), cap)


LENGTH_OUTLIERS_SQL = f"""WITH {CORPUS_CTE},
lens AS (SELECT length(value) AS len FROM corpus WHERE length(value) <= 16),
q AS (SELECT quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.75) AS q3 FROM lens)
SELECT CAST(len AS INTEGER) AS len, CAST(count(*) AS BIGINT) AS n FROM lens, q
WHERE len < q1 - 1.5 * (q3 - q1) OR len > q3 + 1.5 * (q3 - q1) GROUP BY len"""


def length_histogram_by_source(spark: SparkSession, root: str) -> DataFrame:
    return lengths.length_histogram_by_source(corpus_of(spark, root, "source_id", "value"))


LENGTH_HISTOGRAM_BY_SOURCE_SQL = f"""WITH {CORPUS_CTE}
SELECT source_id, CAST(length(value) AS INTEGER) AS len, CAST(count(*) AS BIGINT) AS n
FROM corpus WHERE value IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------- patterns

def pattern_census(spark: SparkSession, root: str) -> DataFrame:
    return patterns.pattern_census(values_of(spark, root))


PATTERN_CENSUS_SQL = f"""WITH {CORPUS_CTE}
{rule_union("corpus")}"""


def pattern_funnel(spark: SparkSession, root: str) -> DataFrame:
    return patterns.pattern_funnel(values_of(spark, root))


PATTERN_FUNNEL_SQL = f"""WITH {CORPUS_CTE}
{rule_funnel("corpus", RULE_NAMES)}"""


def pattern_funnel_policy_path(spark: SparkSession, root: str) -> DataFrame:
    return patterns.policy_path_funnel(values_of(spark, root))


PATTERN_FUNNEL_POLICY_PATH_SQL = f"""WITH {CORPUS_CTE}
{rule_funnel("corpus", POLICY_PATH)}"""


def rule_flags(spark: SparkSession, root: str) -> DataFrame:
    return patterns.rule_flags(values_of(spark, root))


RULE_FLAGS_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, {", ".join(f"{pred} AS {name}" for name, pred in RULE_SQL)} FROM corpus"""


def pattern_census_distinct(spark: SparkSession, root: str) -> DataFrame:
    return patterns.pattern_census_distinct(lines_of(spark, root))


PATTERN_CENSUS_DISTINCT_SQL = f"""WITH distinct_values AS (SELECT DISTINCT value FROM dump_lines WHERE value IS NOT NULL)
{rule_union("distinct_values")}"""


def pattern_census_by_source(spark: SparkSession, root: str) -> DataFrame:
    return patterns.pattern_census_by_source(corpus_of(spark, root, "source_id", "value"))


PATTERN_CENSUS_BY_SOURCE_SQL = f"""WITH {CORPUS_CTE}
SELECT source_id, rule, n FROM (
{rule_union("corpus", "source_id")})"""


def pattern_census_by_month(spark: SparkSession, root: str) -> DataFrame:
    return patterns.pattern_census_by_month(corpus_of(spark, root, "value", "seen_at"))


PATTERN_CENSUS_BY_MONTH_SQL = f"""WITH {CORPUS_CTE},
monthly AS (SELECT CAST(date_trunc('month', timezone('UTC', seen_at)) AS DATE) AS month, value FROM corpus),
totals AS (SELECT month, count(*) AS n_lines FROM monthly GROUP BY month),
by_rule AS ({rule_union("monthly", "month")})
SELECT month, rule, CAST(n_lines AS BIGINT) AS n_lines, n FROM by_rule JOIN totals USING (month)"""


def pattern_census_by_length(spark: SparkSession, root: str) -> DataFrame:
    return patterns.pattern_census_by_length(values_of(spark, root))


PATTERN_CENSUS_BY_LENGTH_SQL = f"""WITH {CORPUS_CTE},
lens AS (SELECT CAST(length(value) AS INTEGER) AS len, value FROM corpus WHERE value IS NOT NULL),
by_len AS ({rule_union("lens", "len")}),
total AS ({rule_union("lens")})
SELECT len, rule, n FROM by_len
UNION ALL SELECT CAST(NULL AS INTEGER) AS len, rule, n FROM total"""


def pattern_overlap(spark: SparkSession, root: str) -> DataFrame:
    return patterns.pattern_overlap(values_of(spark, root))


PATTERN_OVERLAP_SQL = f"""WITH {CORPUS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS rule_a, '{b}' AS rule_b, CAST(count_if(coalesce({pa}, FALSE) AND coalesce({pb}, FALSE)) "
    f"AS BIGINT) AS n FROM corpus"
    for i, (a, pa) in enumerate(RULE_SQL) for (b, pb) in RULE_SQL[i:])


# ---------------------------------------------------------------- characters

ALPHABET_SQL_LITERAL = characters.ALPHABET.replace("'", "''")


def char_position_counts(spark: SparkSession, root: str) -> DataFrame:
    return characters.char_position_counts(values_of(spark, root))


CHAR_POSITION_COUNTS_SQL = f"""WITH {CORPUS_CTE},
cells AS (SELECT CAST(pos AS INTEGER) AS pos, substring(value, pos + 1, 1) AS ch
          FROM corpus, (SELECT unnest(range(8)) AS pos) WHERE value IS NOT NULL)
SELECT ch, pos, CAST(count(*) AS BIGINT) AS n FROM cells
WHERE ch <> '' AND strpos('{ALPHABET_SQL_LITERAL}', ch) > 0 GROUP BY ch, pos"""


def char_position_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    return characters.char_position_counts(corpus_of(spark, root, "source_id", "value"), by=["source_id"])


CHAR_POSITION_COUNTS_BY_SOURCE_SQL = f"""WITH {CORPUS_CTE},
cells AS (SELECT source_id, CAST(pos AS INTEGER) AS pos, substring(value, pos + 1, 1) AS ch
          FROM corpus, (SELECT unnest(range(8)) AS pos) WHERE value IS NOT NULL)
SELECT source_id, ch, pos, CAST(count(*) AS BIGINT) AS n FROM cells
WHERE ch <> '' AND strpos('{ALPHABET_SQL_LITERAL}', ch) > 0 GROUP BY source_id, ch, pos"""


def char_position_matrix(spark: SparkSession, root: str) -> DataFrame:
    return characters.char_position_matrix(values_of(spark, root))


CHAR_POSITION_MATRIX_SQL = f"""WITH {CORPUS_CTE},
cells AS (SELECT pos, substring(value, pos + 1, 1) AS ch
          FROM corpus, (SELECT unnest(range(8)) AS pos) WHERE value IS NOT NULL),
alphabet AS (SELECT CAST(i AS INTEGER) AS ch_order, substring('{ALPHABET_SQL_LITERAL}', i, 1) AS ch
             FROM (SELECT unnest(range(1, 91)) AS i))
SELECT ch_order, ch, {", ".join(f"CAST(count_if(pos = {i}) AS BIGINT) AS pos_{i}" for i in range(8))}
FROM alphabet LEFT JOIN cells USING (ch) GROUP BY ch_order, ch"""


def composition_classes(spark: SparkSession, root: str) -> DataFrame:
    return characters.composition_classes(values_of(spark, root))


COMPOSITION_CLASSES_SQL = f"""WITH {CORPUS_CTE},
flags AS (SELECT regexp_matches(value, '[a-z]') AS has_lower, regexp_matches(value, '[A-Z]') AS has_upper,
                 regexp_matches(value, '[0-9]') AS has_digit,
                 regexp_matches(value, '[!@#$%^&*(),.?":{{}}|<>]') AS has_symbol,
                 regexp_matches(value, '[^a-zA-Z0-9!@#$%^&*(),.?":{{}}|<>]') AS has_other
          FROM corpus WHERE value IS NOT NULL)
SELECT has_lower, has_upper, has_digit, has_symbol, has_other, CAST(count(*) AS BIGINT) AS n
FROM flags GROUP BY ALL"""


def keyboard_walks(spark: SparkSession, root: str) -> DataFrame:
    return characters.keyboard_walks(values_of(spark, root))


KEYBOARD_WALKS_SQL = f"""WITH {CORPUS_CTE},
lowered AS (SELECT translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS v
            FROM corpus WHERE value IS NOT NULL)
""" + "\nUNION ALL\n".join(f"SELECT '{w}' AS walk, CAST(count_if(contains(v, '{w}')) AS BIGINT) AS n FROM lowered"
                           for w in characters.keyboard_walks_of())


def non_ascii_values(spark: SparkSession, root: str) -> DataFrame:
    return characters.non_ascii_values(corpus_of(spark, root, "source_id", "value"))


NON_ASCII_VALUES_SQL = f"""WITH {CORPUS_CTE}
SELECT source_id, CAST(count(value) AS BIGINT) AS n_lines,
       CAST(count_if(regexp_matches(value, '[^\\x00-\\x7F]')) AS BIGINT) AS n_non_ascii,
       CAST(count_if(contains(value, chr(65533))) AS BIGINT) AS n_replacement
FROM corpus GROUP BY source_id"""


def value_masks(spark: SparkSession, root: str) -> DataFrame:
    return characters.value_masks(values_of(spark, root))


VALUE_MASKS_SQL = f"""WITH {CORPUS_CTE},
masked AS (SELECT value, array_to_string(list_transform(string_split(value, ''), lambda c:
             CASE WHEN c = '' THEN '' WHEN regexp_full_match(c, '[a-z]') THEN 'l' WHEN regexp_full_match(c, '[A-Z]') THEN 'u'
                  WHEN regexp_full_match(c, '[0-9]') THEN 'd'
                  WHEN contains('!@#$%^&*(),.?":{{}}|<>', c) THEN 's' ELSE 'o' END), '') AS mask
           FROM corpus WHERE value IS NOT NULL)
SELECT mask, CAST(length(mask) AS INTEGER) AS len, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM masked GROUP BY mask"""


# ---------------------------------------------------------------- words

def explode_words(spark: SparkSession, root: str) -> DataFrame:
    return words.explode_words(values_of(spark, root))


EXPLODE_WORDS_SQL = f"""WITH {CORPUS_CTE},
split AS (SELECT line_id, string_split(value, ' ') AS w FROM corpus WHERE value IS NOT NULL)
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM split"""


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return words.word_counts(values_of(spark, root))


WORD_COUNTS_SQL = f"""WITH {CORPUS_CTE},
w AS (SELECT unnest(string_split(value, ' ')) AS word FROM corpus WHERE value IS NOT NULL)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY word"""


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return words.top_words(values_of(spark, root), k)


TOP_WORDS_SQL = f"""WITH {CORPUS_CTE},
w AS (SELECT unnest(string_split(value, ' ')) AS word FROM corpus WHERE value IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, word LIMIT 20"""


def top_words_nonempty(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return words.top_words(values_of(spark, root), k, drop_empty=True)


TOP_WORDS_NONEMPTY_SQL = f"""WITH {CORPUS_CTE},
w AS (SELECT unnest(string_split(value, ' ')) AS word FROM corpus WHERE value IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, word LIMIT 20"""


def top_word_containment(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return words.top_word_containment(values_of(spark, root), k)


TOP_WORD_CONTAINMENT_SQL = f"""WITH {CORPUS_CTE},
w AS (SELECT unnest(string_split(value, ' ')) AS word FROM corpus WHERE value IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word),
top AS (SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 20)
SELECT CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n,
       CAST((SELECT count(*) FROM corpus WHERE contains(value, top.word)) AS BIGINT) AS n_rows_containing
FROM top"""


def top_words_by_source(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return words.top_words_by_source(corpus_of(spark, root, "source_id", "value"), k)


TOP_WORDS_BY_SOURCE_SQL = f"""WITH {CORPUS_CTE},
w AS (SELECT source_id, unnest(string_split(value, ' ')) AS word FROM corpus WHERE value IS NOT NULL),
c AS (SELECT source_id, word, count(*) AS n FROM w GROUP BY 1, 2),
r AS (SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY n DESC, word) AS rank, word, n FROM c)
SELECT source_id, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 10"""


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return frequent.approx_top_words(values_of(spark, root))


# ---------------------------------------------------------------- whole values

def top_values(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return values.top_values(corpus_of(spark, root, "source_id", "value"), k)


TOP_VALUES_SQL = f"""WITH {CORPUS_CTE},
c AS (SELECT value, count(*) AS n, count(DISTINCT source_id) AS n_sources FROM corpus
      WHERE value IS NOT NULL GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n,
       CAST(n_sources AS BIGINT) AS n_sources
FROM c ORDER BY n DESC, value LIMIT 20"""


def top_values_by_source(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return values.top_values_by_source(corpus_of(spark, root, "source_id", "value"), k)


TOP_VALUES_BY_SOURCE_SQL = f"""WITH {CORPUS_CTE},
c AS (SELECT source_id, value, count(*) AS n FROM corpus WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY n DESC, value) AS rank, value, n
      FROM c)
SELECT source_id, CAST(rank AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 10"""


def approx_top_values(spark: SparkSession, root: str) -> DataFrame:
    return frequent.approx_top_values(values_of(spark, root))


def duplicate_values(spark: SparkSession, root: str) -> DataFrame:
    return values.duplicate_values(corpus_of(spark, root, "source_id", "value"))


DUPLICATE_VALUES_SQL = f"""WITH {CORPUS_CTE}
SELECT value, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT source_id) AS BIGINT) AS n_sources
FROM corpus WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""


def distinct_value_count(spark: SparkSession, root: str) -> DataFrame:
    return values.distinct_value_count(values_of(spark, root))


DISTINCT_VALUE_COUNT_SQL = f"""WITH {CORPUS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) - count(value) AS BIGINT) AS n_null,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct FROM corpus"""


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return values.approx_distinct_values(lines_of(spark, root))


def value_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return values.value_first_seen(corpus_of(spark, root, "source_id", "value", "seen_at"))


VALUE_FIRST_SEEN_SQL = f"""WITH {CORPUS_CTE}
SELECT value, min(seen_at) AS first_seen_at, arg_min(line_id, (seen_at, line_id)) AS first_line_id,
       arg_min(source_id, (seen_at, line_id)) AS first_source_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT source_id) AS BIGINT) AS n_sources
FROM corpus WHERE value IS NOT NULL GROUP BY value"""


def new_values_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return values.new_values_per_batch(corpus_of(spark, root, "source_id", "batch_id", "value", "seen_at"))


NEW_VALUES_PER_BATCH_SQL = f"""WITH {CORPUS_CTE},
batches AS (SELECT batch_id, max(source_id) AS source_id, min(seen_at) AS batch_start,
                   count(*) AS n_lines FROM corpus GROUP BY batch_id),
pairs AS (SELECT DISTINCT batch_id, value FROM corpus WHERE value IS NOT NULL),
firsts AS (SELECT value, arg_min(p.batch_id, (b.batch_start, p.batch_id)) AS batch_id
           FROM pairs p JOIN batches b USING (batch_id) GROUP BY value)
SELECT b.batch_id, b.source_id, b.batch_start, CAST(b.n_lines AS BIGINT) AS n_lines,
       CAST((SELECT count(*) FROM pairs p WHERE p.batch_id = b.batch_id) AS BIGINT) AS n_distinct,
       CAST((SELECT count(*) FROM firsts f WHERE f.batch_id = b.batch_id) AS BIGINT) AS n_new
FROM batches b"""


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    return values.source_overlap(corpus_of(spark, root, "source_id", "value"))


SOURCE_OVERLAP_SQL = f"""WITH {CORPUS_CTE},
sets AS (SELECT DISTINCT source_id, value FROM corpus WHERE value IS NOT NULL),
sizes AS (SELECT source_id, count(*) AS n FROM sets GROUP BY source_id),
shared AS (SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS n_shared
           FROM sets a JOIN sets b ON a.value = b.value AND a.source_id < b.source_id GROUP BY 1, 2)
SELECT source_a, source_b, CAST(n_shared AS BIGINT) AS n_shared, CAST(sa.n AS BIGINT) AS n_a,
       CAST(sb.n AS BIGINT) AS n_b, n_shared / (sa.n + sb.n - n_shared) AS jaccard
FROM shared JOIN sizes sa ON sa.source_id = source_a JOIN sizes sb ON sb.source_id = source_b"""


def top_value_variants(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return values.top_value_variants(corpus_of(spark, root, "source_id", "value"), k)


TOP_VALUE_VARIANTS_SQL = f"""WITH {CORPUS_CTE},
c AS (SELECT value, count(*) AS n FROM corpus WHERE value IS NOT NULL GROUP BY value),
top AS (SELECT row_number() OVER (ORDER BY n DESC, value) AS rank, value, n FROM c ORDER BY n DESC, value LIMIT 20)
SELECT CAST(t.rank AS INTEGER) AS rank, t.value, CAST(t.n AS BIGINT) AS n,
       CAST(count(o.value) AS BIGINT) AS n_variants, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS n_variant_lines
FROM top t LEFT JOIN c o ON o.value <> t.value AND CASE
  WHEN length(o.value) = length(t.value) THEN len(list_filter(range(1, length(t.value) + 1),
       lambda i: substring(o.value, i, 1) <> substring(t.value, i, 1))) = 1
  WHEN length(o.value) = length(t.value) + 1 THEN len(list_filter(range(1, length(o.value) + 1),
       lambda i: substring(o.value, 1, i - 1) || substring(o.value, i + 1) = t.value)) > 0
  WHEN length(o.value) + 1 = length(t.value) THEN len(list_filter(range(1, length(t.value) + 1),
       lambda i: substring(t.value, 1, i - 1) || substring(t.value, i + 1) = o.value)) > 0
  ELSE FALSE END
GROUP BY t.rank, t.value, t.n"""


def leet_base_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return values.leet_base_words(values_of(spark, root), k)


LEET_BASE_WORDS_SQL = f"""WITH {CORPUS_CTE},
bases AS (SELECT value, translate(lower_ascii, '013457@$', 'oleastas') AS base FROM (
            SELECT value, translate(CASE WHEN regexp_matches(value, '[A-Za-z][0@$]+$') THEN value
                                         ELSE regexp_replace(value, '[0-9!@#$%^&*(),.?":{{}}|<>_+=~ -]+$', '') END,
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii
            FROM corpus WHERE value IS NOT NULL)),
c AS (SELECT base, count(*) AS n_lines, count(DISTINCT value) AS n_forms FROM bases
      WHERE regexp_full_match(base, '[a-z]+') GROUP BY base)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, base) AS INTEGER) AS rank, base,
       CAST(n_lines AS BIGINT) AS n_lines, CAST(n_forms AS BIGINT) AS n_forms
FROM c ORDER BY n_lines DESC, base LIMIT 20"""


def trailing_digit_suffixes(spark: SparkSession, root: str) -> DataFrame:
    return values.trailing_digit_suffixes(values_of(spark, root))


TRAILING_DIGIT_SUFFIXES_SQL = f"""WITH {CORPUS_CTE},
parts AS (SELECT regexp_extract(value, '^(.*?)([0-9]+)$', 2) AS suffix,
                 regexp_extract(value, '^(.*?)([0-9]+)$', 1) AS stem
          FROM corpus WHERE value IS NOT NULL AND regexp_full_match(value, '(?s).*[^0-9][0-9]+'))
SELECT suffix, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT stem) AS BIGINT) AS n_stems
FROM parts GROUP BY suffix"""


def year_suffixes(spark: SparkSession, root: str) -> DataFrame:
    return values.year_suffixes(values_of(spark, root))


YEAR_SUFFIXES_SQL = f"""WITH {CORPUS_CTE}
SELECT CAST(right(value, 4) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT left(value, length(value) - 4)) AS BIGINT) AS n_stems
FROM corpus WHERE regexp_full_match(value, '(?s).*[^0-9](19[5-9][0-9]|20[0-2][0-9])')
GROUP BY 1"""


def strength_bits(spark: SparkSession, root: str) -> DataFrame:
    return characters.strength_bits(values_of(spark, root))


def _strength_bits_sql(keys: str) -> str:
    return f"""WITH {CORPUS_CTE},
pooled AS (SELECT {keys} value, length(value) AS len,
                  CASE WHEN regexp_matches(value, '[a-z]') THEN 26 ELSE 0 END
                + CASE WHEN regexp_matches(value, '[A-Z]') THEN 26 ELSE 0 END
                + CASE WHEN regexp_matches(value, '[0-9]') THEN 10 ELSE 0 END
                + CASE WHEN regexp_matches(value, '[\\x20-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7E]') THEN 33 ELSE 0 END
                + CASE WHEN regexp_matches(value, '[^\\x20-\\x7E]') THEN 128 ELSE 0 END AS pool
           FROM corpus WHERE value IS NOT NULL),
banded AS (SELECT {keys} value, CAST(floor(round(CASE WHEN len = 0 THEN 0.0 ELSE len * log2(pool) END, 9) / 10) * 10
                              AS INTEGER) AS bits_lo FROM pooled)
SELECT {keys} bits_lo, bits_lo + 10 AS bits_hi, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM banded GROUP BY {keys} bits_lo"""


STRENGTH_BITS_SQL = _strength_bits_sql("")


def strength_bits_by_source(spark: SparkSession, root: str) -> DataFrame:
    return characters.strength_bits(corpus_of(spark, root, "source_id", "value"), by=["source_id"])


STRENGTH_BITS_BY_SOURCE_SQL = _strength_bits_sql("source_id,")

def date_like_values(spark: SparkSession, root: str) -> DataFrame:
    return values.date_like_values(values_of(spark, root))


def _date_layout_sql(name: str, year_at: int, year_digits: int, month_at: int, day_at: int) -> str:
    year = f"TRY_CAST(substring(value, {year_at}, {year_digits}) AS INTEGER)"
    if year_digits == 2:
        year = f"(CASE WHEN {year} < 30 THEN {year} + 2000 ELSE {year} + 1900 END)"
        plausible = "length(value) = 6"
    else:
        plausible = f"length(value) = 8 AND {year} BETWEEN 1900 AND 2029"
    month, day = f"TRY_CAST(substring(value, {month_at}, 2) AS INTEGER)", f"TRY_CAST(substring(value, {day_at}, 2) AS INTEGER)"
    leap = f"(({year} % 4 = 0 AND {year} % 100 <> 0) OR {year} % 400 = 0)"
    last = f"(CASE WHEN {month} = 2 THEN (CASE WHEN {leap} THEN 29 ELSE 28 END) ELSE 31 - ({month} - 1) % 7 % 2 END)"
    return f"({plausible} AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND {last}) AS {name}"


DATE_LIKE_VALUES_SQL = f"""WITH {CORPUS_CTE},
digits AS (SELECT value FROM corpus WHERE regexp_full_match(value, '[0-9]{{6}}([0-9]{{2}})?')),
flags AS (SELECT value, {", ".join(_date_layout_sql(*layout) for layout in values.DATE_LAYOUTS)} FROM digits)
SELECT layout, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM flags UNPIVOT (fits FOR layout IN ({", ".join(layout[0] for layout in values.DATE_LAYOUTS)}))
WHERE fits GROUP BY layout
UNION ALL
SELECT 'any', CAST(count(*) AS BIGINT), CAST(count(DISTINCT value) AS BIGINT) FROM flags
WHERE {" OR ".join(layout[0] for layout in values.DATE_LAYOUTS)} HAVING count(*) > 0"""

# ---------------------------------------------------------------- policies

def _policies(spark: SparkSession, root: str) -> list[policies.Policy]:
    return policies.load_policies(tables.read_policies(spark, root))


def policy_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_pass_rates(values_of(spark, root), _policies(spark, root))


POLICY_CHECKS_SQL = """checks AS (
  SELECT p.policy_id, p.name, c.value IS NOT NULL AS present,
         length(c.value) < p.min_len AS too_short,
         p.max_len IS NOT NULL AND length(c.value) > p.max_len AS too_long,
         p.need_lower AND NOT regexp_matches(c.value, '[a-z]') AS no_lower,
         p.need_upper AND NOT regexp_matches(c.value, '[A-Z]') AS no_upper,
         p.need_digit AND NOT regexp_matches(c.value, '[0-9]') AS no_digit,
         p.need_symbol AND NOT has_sym AS no_symbol,
         p.min_classes IS NOT NULL AND (CAST(regexp_matches(c.value, '[a-z]') AS INTEGER)
           + CAST(regexp_matches(c.value, '[A-Z]') AS INTEGER) + CAST(regexp_matches(c.value, '[0-9]') AS INTEGER)
           + CAST(has_sym AS INTEGER)) < p.min_classes AS too_few_classes,
         c.source_id, c.seen_at, length(c.value) AS len
  FROM corpus c CROSS JOIN policy_candidates p,
       LATERAL (SELECT len(list_filter(string_split(coalesce(p.symbols, '!@#$%^&*(),.?":{}|<>'), ''),
                                        lambda x: contains(c.value, x))) > 0 AS has_sym)
  WHERE c.value IS NOT NULL)"""
PASS_SQL = ("NOT (too_short OR too_long OR no_lower OR no_upper OR no_digit OR no_symbol "
            "OR too_few_classes)")

POLICY_PASS_RATES_SQL = f"""WITH {CORPUS_CTE}, {POLICY_CHECKS_SQL},
totals AS (SELECT count(value) AS n_lines FROM corpus)
SELECT p.policy_id, p.name, CAST(t.n_lines AS BIGINT) AS n_lines,
       CAST((SELECT count_if({PASS_SQL}) FROM checks WHERE checks.policy_id = p.policy_id) AS BIGINT) AS n_pass,
       CASE WHEN t.n_lines > 0 THEN (SELECT count_if({PASS_SQL}) FROM checks WHERE checks.policy_id = p.policy_id)
            / t.n_lines END AS share
FROM policy_candidates p, totals t"""


def policy_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_failure_reasons(values_of(spark, root), _policies(spark, root))


POLICY_FAILURE_REASONS_SQL = f"""WITH {CORPUS_CTE}, {POLICY_CHECKS_SQL},
reasons AS (
  SELECT policy_id, 'too_short' AS reason, count_if(too_short) AS n FROM checks GROUP BY 1
  UNION ALL SELECT policy_id, 'too_long', count_if(too_long) FROM checks GROUP BY 1
  UNION ALL SELECT policy_id, 'no_lower', count_if(no_lower) FROM checks GROUP BY 1
  UNION ALL SELECT policy_id, 'no_upper', count_if(no_upper) FROM checks GROUP BY 1
  UNION ALL SELECT policy_id, 'no_digit', count_if(no_digit) FROM checks GROUP BY 1
  UNION ALL SELECT policy_id, 'no_symbol', count_if(no_symbol) FROM checks GROUP BY 1
  UNION ALL SELECT policy_id, 'too_few_classes', count_if(too_few_classes) FROM checks GROUP BY 1),
has AS (
  SELECT policy_id, 'too_short' AS reason FROM policy_candidates
  UNION ALL SELECT policy_id, 'too_long' FROM policy_candidates WHERE max_len IS NOT NULL
  UNION ALL SELECT policy_id, 'no_lower' FROM policy_candidates WHERE need_lower
  UNION ALL SELECT policy_id, 'no_upper' FROM policy_candidates WHERE need_upper
  UNION ALL SELECT policy_id, 'no_digit' FROM policy_candidates WHERE need_digit
  UNION ALL SELECT policy_id, 'no_symbol' FROM policy_candidates WHERE need_symbol
  UNION ALL SELECT policy_id, 'too_few_classes' FROM policy_candidates WHERE min_classes IS NOT NULL)
SELECT h.policy_id, h.reason, CAST(coalesce(r.n, 0) AS BIGINT) AS n
FROM has h LEFT JOIN reasons r USING (policy_id, reason)"""


def policy_pass_by_source(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_pass_by_source(corpus_of(spark, root, "source_id", "value"), _policies(spark, root))


POLICY_PASS_BY_SOURCE_SQL = f"""WITH {CORPUS_CTE}, {POLICY_CHECKS_SQL},
sources AS (SELECT source_id, count(value) AS n_lines FROM corpus GROUP BY source_id),
passes AS (SELECT policy_id, source_id, count_if({PASS_SQL}) AS n_pass FROM checks GROUP BY 1, 2)
SELECT p.policy_id, s.source_id, CAST(s.n_lines AS BIGINT) AS n_lines, CAST(coalesce(x.n_pass, 0) AS BIGINT) AS n_pass
FROM policy_candidates p CROSS JOIN sources s LEFT JOIN passes x ON x.policy_id = p.policy_id
  AND x.source_id = s.source_id"""


def policy_pass_by_month(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_pass_by_month(corpus_of(spark, root, "value", "seen_at"), _policies(spark, root))


POLICY_PASS_BY_MONTH_SQL = f"""WITH {CORPUS_CTE}, {POLICY_CHECKS_SQL}
SELECT policy_id, CAST(date_trunc('month', timezone('UTC', seen_at)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count_if({PASS_SQL}) AS BIGINT) AS n_pass,
       count_if({PASS_SQL}) / count(*) AS share
FROM checks GROUP BY 1, 2"""


def policy_pass_by_length(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_pass_by_length(values_of(spark, root), _policies(spark, root))


POLICY_PASS_BY_LENGTH_SQL = f"""WITH {CORPUS_CTE}, {POLICY_CHECKS_SQL}
SELECT policy_id, CAST(len AS INTEGER) AS len,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count_if({PASS_SQL}) AS BIGINT) AS n_pass,
       count_if({PASS_SQL}) / count(*) AS share
FROM checks GROUP BY 1, 2"""


# ---------------------------------------------------------------- deliveries and sources

def redelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.redelivered_rows(lines_of(spark, root))


REDELIVERED_ROWS_SQL = """SELECT line_id, CAST(count(*) AS BIGINT) AS copies FROM dump_lines
GROUP BY line_id HAVING count(*) > 1"""


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.late_rows(lines_of(spark, root))


LATE_ROWS_SQL = f"""WITH {CORPUS_CTE}
SELECT line_id, source_id, batch_id, CAST((epoch_us(loaded_at) - epoch_us(seen_at)) // 1000000 AS BIGINT) AS delay_s
FROM corpus WHERE epoch_us(loaded_at) - epoch_us(seen_at) > 86400000000"""


def batch_line_gaps(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.batch_line_gaps(lines_of(spark, root))


BATCH_LINE_GAPS_SQL = """SELECT batch_id, max(source_id) AS source_id, CAST(count(DISTINCT line_no) AS BIGINT) AS n_received,
       max(line_no) AS max_line_no, CAST(max(line_no) - count(DISTINCT line_no) AS BIGINT) AS n_missing
FROM dump_lines GROUP BY batch_id"""


def daily_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.daily_line_counts(lines_of(spark, root))


DAILY_LINE_COUNTS_SQL = f"""WITH {CORPUS_CTE}
SELECT CAST(timezone('UTC', seen_at) AS DATE) AS day, source_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(epoch_us(loaded_at) - epoch_us(seen_at) > 86400000000) AS BIGINT) AS n_late,
       CAST(count_if(value IS NULL) AS BIGINT) AS n_null
FROM corpus GROUP BY 1, 2"""


def validate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean and quarantined corpus tables; return (line_id, source_id, issue).

    The corpus is deduplicated and tagged once and written in one job,
    partitioned by ``quarantined``: ``lines/quarantined=true`` is the quarantine
    table (with each line's ``issues``) and ``lines/quarantined=false`` the clean
    one.  The returned rows read only the quarantine partition, which a clean
    corpus does not have.
    """
    corpus = corpus_ops.corpus(lines_of(spark, root))
    folder = storage.new_folder(spark, "validated")
    tagged = deliveries.tag_issues(corpus)
    tagged.write.mode("overwrite").partitionBy("quarantined").parquet(f"{folder}/lines")
    written = spark.read.schema(tagged.schema).parquet(f"{folder}/lines").where("quarantined")
    return written.select("line_id", "source_id", F.explode("issues").alias("issue"))


VALIDATE_LINES_SQL = f"""WITH {CORPUS_CTE},
issues AS (
  SELECT line_id, source_id, 'null_value' AS issue FROM corpus WHERE value IS NULL
  UNION ALL SELECT line_id, source_id, 'empty' FROM corpus WHERE value = ''
  UNION ALL SELECT line_id, source_id, 'blank' FROM corpus WHERE value <> '' AND regexp_full_match(value, '[ \\t\\n\\r\\x0B\\f]+')
  UNION ALL SELECT line_id, source_id, 'edge_space' FROM corpus
    WHERE regexp_matches(value, '[^ \\t\\n\\r\\x0B\\f]') AND regexp_matches(value, '^[ \\t]|[ \\t]$')
  UNION ALL SELECT line_id, source_id, 'too_long' FROM corpus WHERE length(value) > 256
  UNION ALL SELECT line_id, source_id, 'terminator' FROM corpus WHERE regexp_matches(value, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]')
  UNION ALL SELECT line_id, source_id, 'replacement' FROM corpus WHERE contains(value, chr(65533)))
SELECT line_id, source_id, issue FROM issues"""


def source_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.source_label_conflicts(tables.read_sources(spark, root))


SOURCE_LABEL_CONFLICTS_SQL = """WITH norm AS (
  SELECT source_id, label, lcase_ascii AS norm_label FROM (
    SELECT source_id, label,
           translate(regexp_replace(label, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lcase_ascii
    FROM dump_sources)),
counted AS (SELECT *, count(*) OVER (PARTITION BY norm_label) AS n_same_norm FROM norm)
SELECT source_id, label, norm_label,
       CASE WHEN regexp_matches(label, '^[ \\t\\n\\r]|[ \\t\\n\\r]$') THEN 'untrimmed'
            WHEN label <> norm_label THEN 'case' ELSE 'clash' END AS issue,
       CAST(n_same_norm AS BIGINT) AS n_same_norm
FROM counted WHERE label <> norm_label OR n_same_norm > 1"""


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    return catalog.source_profile(lines_of(spark, root), tables.read_sources(spark, root))


SOURCE_PROFILE_SQL = f"""WITH {CORPUS_CTE},
per_value AS (SELECT source_id, value, count(*) AS n FROM corpus GROUP BY 1, 2),
prof AS (SELECT source_id, sum(n) AS n_lines, coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS n_null,
                coalesce(sum(n) FILTER (WHERE value = ''), 0) AS n_empty, count(value) AS n_distinct,
                sum(length(value) * n) / sum(n) FILTER (WHERE value IS NOT NULL) AS avg_len,
                max(n) FILTER (WHERE value IS NOT NULL) AS top_n
         FROM per_value GROUP BY source_id)
SELECT s.source_id, s.label, CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(n_null, 0) AS BIGINT) AS n_null, CAST(coalesce(n_empty, 0) AS BIGINT) AS n_empty,
       CAST(coalesce(n_distinct, 0) AS BIGINT) AS n_distinct, CAST(avg_len AS DOUBLE) AS avg_len,
       CAST(top_n / n_lines AS DOUBLE) AS top_share
FROM dump_sources s LEFT JOIN prof USING (source_id)"""


def encoding_check(spark: SparkSession, root: str) -> DataFrame:
    return catalog.encoding_check(lines_of(spark, root), tables.read_sources(spark, root))


ENCODING_CHECK_SQL = f"""WITH {CORPUS_CTE},
per AS (SELECT source_id, count(*) AS n_lines,
               count_if(regexp_matches(hex(raw), '^(?:..)*[89A-F]')) AS n_non_ascii,
               count_if(try(decode(raw)) IS NULL) AS n_invalid_utf8
        FROM corpus GROUP BY source_id)
SELECT s.source_id, s.encoding, CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(n_non_ascii, 0) AS BIGINT) AS n_non_ascii,
       CAST(coalesce(n_invalid_utf8, 0) AS BIGINT) AS n_invalid_utf8
FROM dump_sources s LEFT JOIN per USING (source_id)"""


def redecode_values(spark: SparkSession, root: str) -> DataFrame:
    return catalog.redecode_values(lines_of(spark, root), tables.read_sources(spark, root))


REDECODE_VALUES_SQL = f"""WITH {CORPUS_CTE},
decoded AS (
  SELECT c.line_id, c.source_id, c.value AS stored,
         CASE WHEN lower(s.encoding) = 'iso-8859-1' THEN
                array_to_string(list_transform(range(octet_length(c.raw)),
                  lambda i: chr(CAST('0x' || substr(hex(c.raw), 2 * i + 1, 2) AS INTEGER))), '')
              ELSE try(decode(c.raw)) END AS value
  FROM corpus c LEFT JOIN dump_sources s USING (source_id))
SELECT line_id, source_id, value, value IS DISTINCT FROM stored AS changed FROM decoded"""


# ---------------------------------------------------------------- screening patterns

def _screen(spark: SparkSession, root: str) -> tuple[list[screening.ScreenPattern], list[tuple[int, str]]]:
    return screening.split_valid(spark, screening.load_patterns(tables.read_screen_patterns(spark, root)))


def screen_pattern_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Counts per usable active pattern; rejected ones are written to the table ``invalid`` in ``folder``, with the reason.

    Each distinct value is tested once.
    """
    good, bad = _screen(spark, root)
    screening.invalid_patterns(spark, bad).write.mode("overwrite").parquet(
        f"{folder or storage.new_folder(spark, 'screen')}/invalid")
    counted = values_of(spark, root).where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    counts = screening.screen_pattern_counts(counted, good, n="n")
    return counts.select("pattern_id", "label", "n")


def screen_pattern_matches(spark: SparkSession, root: str) -> DataFrame:
    good, _ = _screen(spark, root)
    return screening.screen_pattern_matches(values_of(spark, root), good)


# ---------------------------------------------------------------- raw files

def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return raw_files.read_text_lines(tables.read_files(spark, root))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    return raw_files.duplicate_files(tables.read_files(spark, root))


DUPLICATE_FILES_SQL = """WITH firsts AS (
  SELECT path, body, arg_min(file_id, (received_at, file_id)) AS first_file_id FROM dump_files GROUP BY path, body)
SELECT f.file_id, firsts.first_file_id, f.path FROM dump_files f JOIN firsts USING (path, body)
WHERE f.file_id <> firsts.first_file_id"""


def file_line_profile(spark: SparkSession, root: str) -> DataFrame:
    return raw_files.file_line_profile(tables.read_files(spark, root), tables.read_sources(spark, root))


def ingest_files_to_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write decoded lines of first-received files, and quarantine undecodable ones; return the lines.

    The tables are ``lines`` and ``quarantine`` in ``folder``.  A run into the same folder
    replaces both, so a rerun adds no line twice and mends a run that was stopped.
    """
    files = raw_files.first_copies(tables.read_files(spark, root))
    decoded = raw_files.decoded_lines(files, tables.read_sources(spark, root)).checkpoint()
    folder = folder or storage.new_folder(spark, "ingested")
    (decoded.where(~F.col("valid")).select("file_id", "line_no", "source_id", "raw")
     .write.mode("overwrite").parquet(f"{folder}/quarantine"))
    kept = decoded.where("valid").select("file_id", "line_no", "source_id", "value")
    return storage.write_table(kept, f"{folder}/lines")


# ---------------------------------------------------------------- report and results

def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the report table, all sections computed from one stored table of distinct values; return it."""
    folder = storage.new_folder(spark, "audit")
    counted = values_of(spark, root).where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return storage.write_table(report.audit_report(storage.write_table(counted, f"{folder}/values")), f"{folder}/report")


def write_results(spark: SparkSession, root: str) -> DataFrame:
    """Persist the analyses, each as its own table, replacing the previous run's tables.

    The output folder is fixed (``results`` under the shared folder), so a rerun
    replaces each table in place.  Source label clashes are written first, so
    they are on record before any per-source table is published.  Returns the
    manifest (name, path, n_rows) of this run's tables, also written as
    ``_manifest``.
    """
    folder = f"{storage.shared_root(spark)}/wordsift/results"
    conflicts = report.write_results(
        {"source_label_conflicts": catalog.source_label_conflicts(tables.read_sources(spark, root))}, folder)
    run = storage.new_folder(spark, "results")
    counted = corpus_of(spark, root, "source_id", "value").groupBy("source_id", "value").agg(F.count(F.lit(1)).alias("n"))
    results = report.result_tables(storage.write_table(counted, f"{run}/per_source"), run)
    manifest = conflicts.unionByName(report.write_results(results, folder))
    return storage.write_table(manifest.repartition(1), f"{folder}/_manifest")


# ---------------------------------------------------------------- streams over the received tables

# Each job takes the ``folder`` of its output and checkpoint.  Called again with the same one, it goes on
# where the last call ended; without one it begins anew.

def _stream_folder(spark: SparkSession, name: str, folder: str | None) -> tuple[str, str]:
    line_streams.use_rocksdb_state(spark)
    folder = folder or storage.new_folder(spark, name)
    return f"{folder}/out", f"{folder}/checkpoint"


def _arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_streams.line_stream(spark, *line_streams.arrivals(spark, tables.table_path(root, tables.LINES)))


def stream_ingest_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_folder(spark, "stream-corpus", folder)
    line_streams.ingest_lines(_arriving_lines(spark, root), out, ck)
    return spark.read.parquet(out)


def stream_pattern_census(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_folder(spark, "stream-census", folder)
    line_streams.pattern_census(_arriving_lines(spark, root), out, ck)
    return spark.read.parquet(out)


def stream_word_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_folder(spark, "stream-words", folder)
    line_streams.word_counts(_arriving_lines(spark, root), out, ck)
    return line_streams.latest_rows(spark, out, ["word"])


def stream_top_values(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_folder(spark, "stream-values", folder)
    line_streams.value_counts(_arriving_lines(spark, root), out, ck)
    return line_streams.top_values(spark, out)


STREAM_TOP_VALUES_SQL = f"""WITH {CORPUS_CTE},
c AS (SELECT value, count(*) AS n FROM corpus WHERE value IS NOT NULL GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, value LIMIT 20"""


def stream_screen_pattern_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_folder(spark, "stream-screen", folder)
    good, bad = _screen(spark, root)
    screening.invalid_patterns(spark, bad).write.mode("overwrite").parquet(f"{out}-invalid")
    return line_streams.screen_pattern_counts(_arriving_lines(spark, root), good, out, ck)


def stream_hourly_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_folder(spark, "stream-hours", folder)
    line_streams.hourly_counts(_arriving_lines(spark, root),
                               out, f"{out}-late", ck)
    return line_streams.latest_rows(spark, out, ["window_start"])


STREAM_HOURLY_COUNTS_SQL = f"""WITH {CORPUS_CTE}
SELECT to_timestamp((epoch_us(seen_at) // 3600000000) * 3600) AS window_start, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(value IS NOT NULL AND length(value) <= 5) AS BIGINT) AS n_short,
       CAST(count_if(value IS NULL) AS BIGINT) AS n_null
FROM corpus WHERE epoch_us(loaded_at) - epoch_us(seen_at) <= 86400000000 GROUP BY 1"""


def stream_files_to_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    out, ck = _stream_folder(spark, "stream-files", folder)
    stream = file_streams.file_stream(spark, *line_streams.arrivals(spark, tables.table_path(root, tables.FILES)))
    file_streams.files_to_lines(stream, tables.read_sources(spark, root), out, ck)
    return spark.read.parquet(f"{out}/lines").select("file_id", "line_no", "source_id", "value")


def stream_breach_matches(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Lines whose value became public within two years of capture, as lines and breaches arrive."""
    out, ck = _stream_folder(spark, "stream-breaches", folder)
    breached = file_streams.file_stream(spark, *line_streams.arrivals(spark, tables.table_path(root, tables.BREACHED)))
    return breach_streams.match_breaches(_arriving_lines(spark, root), breached, out, ck)


def stream_source_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sources that have brought no new value for a week, because they fell silent or send only known values."""
    out, ck = _stream_folder(spark, "stream-alerts", folder)
    return alert_streams.source_alerts(_arriving_lines(spark, root), out, ck)
