"""Column expressions: event time parsing, study-area predicates, geodesic distance and zoning."""
