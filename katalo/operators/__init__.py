"""DataFrame-to-DataFrame operators: record parsing, aggregation, ranking, graphs and similarity."""
