"""DataFrame-to-DataFrame building blocks of the index, graph, search and file jobs."""
