"""DataFrame transformations of the warehouse: detail, summaries, marts, reports, analyses and models."""
