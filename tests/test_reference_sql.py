"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_root
from linksearch.plans import file_jobs, index_jobs

CASES = [
    ("parse_doc_text", index_jobs.parse_doc_text, index_jobs.PARSE_DOC_TEXT_SQL),
    ("tokenize_documents", index_jobs.tokenize_documents, index_jobs.TOKENIZE_DOCUMENTS_SQL),
    ("build_postings", index_jobs.build_postings, index_jobs.BUILD_POSTINGS_SQL),
    ("term_stats", index_jobs.term_stats, index_jobs.TERM_STATS_SQL),
    ("index_statistics", index_jobs.index_statistics, index_jobs.INDEX_STATISTICS_SQL),
    ("top_terms_by_df", index_jobs.top_terms_by_df, index_jobs.TOP_TERMS_BY_DF_SQL),
    ("export_index_text", index_jobs.export_index_text, index_jobs.EXPORT_INDEX_TEXT_SQL),
    ("tokenize_file_lines", file_jobs.tokenize_file_lines, file_jobs.TOKENIZE_FILE_LINES_SQL),
    ("term_file_counts", file_jobs.term_file_counts, file_jobs.TERM_FILE_COUNTS_SQL),
    ("file_index_text", file_jobs.file_index_text, file_jobs.FILE_INDEX_TEXT_SQL),
    ("route_log_lines", file_jobs.route_log_lines, file_jobs.ROUTE_LOG_LINES_SQL),
    ("route_counts", file_jobs.route_counts, file_jobs.ROUTE_COUNTS_SQL),
]


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("doc_text", "text_files", "op_log", "index_text", "query_log", "wiki_dump"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    return tuple(v) if isinstance(v, list) else v


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    data_dir = str(data_root() / sf)
    cols, want = _duck(data_dir, sql)
    df = job(spark, data_dir)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
    assert got == want
