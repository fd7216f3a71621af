"""DataFrame operators: selection, joins, ranking, extraction, I/O stages."""
