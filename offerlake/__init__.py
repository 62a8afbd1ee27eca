"""offerlake: job-offer ingestion, validation, normalization and search on Spark.

The package turns landed provider snapshots (Adzuna JSON arrays, France Travail
JSON envelopes, paged Adzuna search responses) and the France Travail offer lake
into typed DataFrames: one normalized offer table, per-contract validation
results and rejects, quality profiles, a current-offers table, and the provider's
search (filters, sorts, paging, facets) re-expressed as DataFrame operations.

Every public function takes and returns DataFrames or Columns; nothing is
collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
