"""DataFrame -> DataFrame operators (aggregations, reports, merges, reshaping)."""
