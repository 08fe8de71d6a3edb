"""DataFrame operators: lookups, event keying, aggregations and rankings."""
