"""Time series analytics: rates, prices, cross-series comparisons, key lineage and delivery volumes."""
