-- Documents per collection.
SELECT collection, count(*) AS documents FROM zscore_docs GROUP BY collection
