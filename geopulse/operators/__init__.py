"""DataFrame operators: parsing, counts, joins, positions, sampling and summaries."""
