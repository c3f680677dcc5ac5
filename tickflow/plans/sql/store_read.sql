-- Stored documents with the window label taken from the collection name.
SELECT doc_id, collection,
       CASE WHEN starts_with(collection, 'zscore_') THEN substr(collection, 8) END AS "window",
       "timestamp", symbol, zscore_price
FROM zscore_docs
