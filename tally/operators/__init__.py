"""DataFrame operators: aggregation, joins, ranking, lineage and graph steps."""
