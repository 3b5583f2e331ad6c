"""linksearch: keyword search over wiki-style page dumps, built on Spark SQL.

The package turns a page-per-line XML dump into a document store, a positional
inverted index and a PageRank table, and answers whole tables of keyword
queries with the best pages (TF-IDF times PageRank) and text snippets.  Two side
jobs build a per-file word index and split a delimited log by one field.

Layout:
    functions/  column expressions (tokenizers, link targets, id parsing, XML)
    sources/    readers and writers of the text formats and the stored tables
    operators/  DataFrame -> DataFrame building blocks (index, graph, search)
    plans/      runnable jobs that read a folder of tables and combine the above
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
