"""Domain-free DataFrame operators: keys, joins, ranking, periods, SCD2,
quality checks and storage layout."""
