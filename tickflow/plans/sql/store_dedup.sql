-- One document per group of copies, the smallest doc_id kept.
SELECT min(doc_id) AS doc_id, collection, "timestamp", symbol, zscore_price
FROM zscore_docs GROUP BY collection, "timestamp", symbol, zscore_price
