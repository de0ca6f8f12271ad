"""DataFrame-to-DataFrame jobs: listings, lookups, features, pages, models and reports."""
