-- The five documents with the smallest doc_id.
SELECT doc_id, collection, "timestamp", symbol, zscore_price FROM zscore_docs ORDER BY doc_id LIMIT 5
