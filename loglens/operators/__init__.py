"""DataFrame-to-DataFrame operators: parsing, filters, aggregates, ranking, scans, sinks, generation."""
