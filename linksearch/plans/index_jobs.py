"""Index jobs over ``id TAB text`` hand-off lines and over shipped index text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksearch.operators import index, sketches, validate
from linksearch.operators.search import split_terms
from linksearch.session import stored, work_path
from linksearch.sources.doc_text import parse_doc_text as parse_lines
from linksearch.sources.doc_text import valid_documents
from linksearch.sources.index_text import accepted_index_rows, parse_index_lines, write_index_text
from linksearch.sources.store import in_buckets, term_buckets, write_by_term
from linksearch.sources.tables import read_table

# Terms looked up by ``lookup_postings`` when no list is given: two common words,
# a capitalised word, a word absent from the texts and a repeated entry.
DEFAULT_LOOKUP_TERMS = ("ox", "dy", "cy", "Sandbox", "zzzabsent", "ox")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_documents(read_table(spark, data_dir, "doc_text"))


def parse_doc_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(raw_id, doc_id, text)`` per hand-off line, split at the first tab."""
    return parse_lines(read_table(spark, data_dir, "doc_text"))


def validate_doc_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``(problem, line, n)``; failing and clean lines are written to separate folders."""
    out = out or work_path(spark, "doc-text-checks")
    lines = read_table(spark, data_dir, "doc_text")
    problems = stored(validate.doc_text_problems(lines))
    bad = problems.select("line").distinct()
    lines.join(bad, "line", "left_semi").write.mode("overwrite").parquet(f"{out}/quarantined")
    lines.join(bad, "line", "left_anti").write.mode("overwrite").parquet(f"{out}/clean")
    return problems


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, pos, term)`` per letter token of every kept line."""
    return index.tokenize(_docs(spark, data_dir))


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, doc_id, tf, positions)`` with ordinals pooled per id."""
    return index.postings_from_docs(_docs(spark, data_dir))


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, df, cf)`` per term."""
    return index.term_stats(index.postings_from_docs(_docs(spark, data_dir)))


def build_inverted_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Nested index rows; also written as index text lines (folder replaced on rerun)."""
    out = out or work_path(spark, "index-text")
    built = stored(index.inverted_index(index.postings_from_docs(_docs(spark, data_dir))))
    write_index_text(built, out)
    return built


def export_index_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the positional index as text lines; return them read back."""
    out = out or work_path(spark, "index-text")
    built = index.inverted_index(index.postings_from_docs(_docs(spark, data_dir)))
    write_index_text(built, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def index_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the index of the hand-off lines."""
    return index.index_statistics(_docs(spark, data_dir))


def top_terms_by_df(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms held by the most documents."""
    stats = index.term_stats(index.postings_from_docs(_docs(spark, data_dir)))
    return index.top_terms_by_df(stats, k)


def _postings_store(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    """The postings stored at ``store`` by :func:`store_postings`; built anew when it is None."""
    if store is None:
        store = work_path(spark, "postings")
        store_postings(spark, data_dir, store)
    return spark.read.parquet(f"{store}/postings")


def store_postings(spark: SparkSession, data_dir: str, store: str) -> None:
    """Index the hand-off lines and store the postings for later lookups."""
    write_by_term(index.postings_from_docs(_docs(spark, data_dir)), f"{store}/postings", "doc_id")


def lookup_postings(spark: SparkSession, data_dir: str,
                    terms: tuple[str, ...] | list[str] = DEFAULT_LOOKUP_TERMS,
                    store: str | None = None) -> DataFrame:
    """Postings and df of the listed terms, from a stored index."""
    asked = spark.createDataFrame([(t,) for t in terms], "term string")
    postings = in_buckets(_postings_store(spark, data_dir, store), term_buckets(asked))
    stats = index.term_stats(postings.filter(F.col("term").isin(sorted(set(terms)))))
    return index.lookup_postings(postings, stats, list(terms))


def lookup_logged_terms(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Postings and df of every term of the query log, from a stored index."""
    asked = stored(split_terms(read_table(spark, data_dir, "query_log").select("query_id", "query"))
                   .where("term != ''").select("term").distinct())
    postings = in_buckets(_postings_store(spark, data_dir, store), term_buckets(asked))
    found = postings.join(asked, "term", "left_semi")
    dfs = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return found.join(dfs, "term").select("term", "doc_id", "tf", "positions", "df")


def parse_index_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed rows of accepted index lines; the rejected-line count is written as a report."""
    out = out or work_path(spark, "index-parse")
    parsed = stored(parse_index_lines(read_table(spark, data_dir, "index_text")))
    parsed.agg(F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected")).coalesce(1) \
        .write.mode("overwrite").parquet(f"{out}/report")
    return parsed.filter("accepted").select("term", "df", "postings")


def validate_index_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``(problem, line, n)``; failing lines are quarantined in their own folder."""
    out = out or work_path(spark, "index-checks")
    lines = read_table(spark, data_dir, "index_text")
    problems = stored(validate.index_text_problems(lines))
    lines.join(problems.select("line").distinct(), "line", "left_semi") \
        .write.mode("overwrite").parquet(f"{out}/quarantined")
    return problems


def merge_index_shards(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One consistent posting list per term from lines written by separate shards."""
    out = out or work_path(spark, "merged-index")
    merged = validate.merge_index_rows(accepted_index_rows(read_table(spark, data_dir, "index_text")))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def import_index_text(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load index lines into a term-keyed store (one row per term), quarantining rejects."""
    store = store or work_path(spark, "index-store")
    parsed = stored(parse_index_lines(read_table(spark, data_dir, "index_text")))
    parsed.filter(~F.col("accepted")).select("line").write.mode("overwrite").parquet(
        f"{store}/rejected"
    )
    accepted = parsed.filter("accepted")
    # Several different lines of one term: keep the one with the greatest text.
    one = accepted.groupBy("term").agg(F.max_by(F.struct("df", "postings"), F.col("line")).alias("r"))
    p = int(spark.conf.get("spark.sql.shuffle.partitions"))
    one.select("term", "r.df", "r.postings").repartitionByRange(p, "term") \
        .sortWithinPartitions("term").write.mode("overwrite").parquet(f"{store}/index")
    return spark.read.parquet(f"{store}/index")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size of the hand-off documents and the exact token count."""
    return sketches.distinct_terms_estimate(_docs(spark, data_dir))


def approx_term_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term a count-min estimate of df that never falls below the true value."""
    return sketches.term_df_estimate(_docs(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views by name.  Tests compare the jobs with them.

_VALID_LINES_SQL = r"""
  SELECT TRY_CAST(trim_id AS BIGINT) AS doc_id, text
  FROM (
    SELECT regexp_replace(split_part(line, chr(9), 1), '^\s+|\s+$', '', 'g') AS trim_id,
           substr(line, strpos(line, chr(9)) + 1) AS text
    FROM doc_text
    WHERE strpos(line, chr(9)) > 0
  )
  WHERE regexp_full_match(trim_id, '[+-]?[0-9]+') AND TRY_CAST(trim_id AS BIGINT) IS NOT NULL
"""

_TOKENS_SQL = f"""
  SELECT doc_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos,
         unnest(toks) AS term
  FROM (SELECT doc_id, regexp_extract_all(text, '[A-Za-z]+') AS toks FROM ({_VALID_LINES_SQL}))
  WHERE len(toks) > 0
"""

PARSE_DOC_TEXT_SQL = r"""
SELECT split_part(line, chr(9), 1) AS raw_id,
       CASE WHEN regexp_full_match(regexp_replace(split_part(line, chr(9), 1), '^\s+|\s+$', '', 'g'),
                                   '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(split_part(line, chr(9), 1), '^\s+|\s+$', '', 'g') AS BIGINT)
       END AS doc_id,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS text
FROM doc_text
"""

TOKENIZE_DOCUMENTS_SQL = _TOKENS_SQL

BUILD_POSTINGS_SQL = f"""
SELECT term, doc_id, count(*) AS tf, list_sort(list(pos)) AS positions
FROM ({_TOKENS_SQL}) GROUP BY term, doc_id
"""

TERM_STATS_SQL = f"""
SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS cf FROM ({BUILD_POSTINGS_SQL}) GROUP BY term
"""

INDEX_STATISTICS_SQL = f"""
SELECT (SELECT count(*) FROM ({_VALID_LINES_SQL})) AS n_lines,
       (SELECT count(DISTINCT doc_id) FROM ({_VALID_LINES_SQL})) AS n_docs,
       (SELECT count(*) FROM ({_TOKENS_SQL})) AS n_tokens,
       (SELECT count(*) FROM ({TERM_STATS_SQL})) AS n_terms,
       (SELECT CAST(coalesce(sum(df), 0) AS BIGINT) FROM ({TERM_STATS_SQL})) AS n_postings,
       (SELECT CAST(coalesce(max(df), 0) AS BIGINT) FROM ({TERM_STATS_SQL})) AS max_df
"""

TOP_TERMS_BY_DF_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df
FROM ({TERM_STATS_SQL}) ORDER BY df DESC, term LIMIT 100
"""

EXPORT_INDEX_TEXT_SQL = f"""
SELECT term || ',' || count(*) || ',' ||
       string_agg(doc_id || ':' || tf || ':' || array_to_string(positions, ' '), ';' ORDER BY doc_id)
       AS line
FROM ({BUILD_POSTINGS_SQL}) GROUP BY term
"""
