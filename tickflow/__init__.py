"""tickflow: price-tick analytics on Apache Spark.

Validates raw quote payloads into typed ticks, computes per-symbol mean and
volatility over tumbling event-time windows, scores ticks against those
windows, measures how long each price waits for a higher or a lower one, and
moves the results through JSON message topics into a per-window store. Every
transform is a DataFrame -> DataFrame function that works on batch tables and,
where it makes sense, on Structured Streaming DataFrames.
"""

__version__ = "0.1.0"
