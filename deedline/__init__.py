"""deedline: county property capture data as Spark jobs.

Stored crawler responses (parcel pages, tax bills, clerk records, searches, permits,
images) are turned into typed, deduplicated tables; backfill manifests and pending work
are generated as DataFrames; and the stores are kept current with Structured Streaming.
"""

__version__ = "0.1.0"
