"""DataFrame transformations for the study, chainable with ``DataFrame.transform``.

Raw rows are never partitioned by coin or term alone, because those keys can be heavily skewed. They are first
reduced to one row per day or month with map-side aggregation. Window functions run only on these aggregated series,
whose size is bounded by the date range.
"""
