"""DataFrame operators: capture selection, HTML shredding, extraction, manifests,
joins, aggregations and windows."""
