-- Populated collections.
SELECT DISTINCT collection FROM zscore_docs
