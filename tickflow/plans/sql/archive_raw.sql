-- Every z-score message, unparsed.
SELECT msg_offset, value FROM zscore_messages
