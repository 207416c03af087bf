"""Sinks: appends, inserts of unseen records, upserts, blobs, exports and ledgers."""
