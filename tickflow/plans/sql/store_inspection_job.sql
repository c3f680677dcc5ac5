-- Documents per collection, as the inspection job reports them.
SELECT collection, count(*) AS documents FROM zscore_docs GROUP BY collection
