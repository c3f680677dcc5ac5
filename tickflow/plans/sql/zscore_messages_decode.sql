-- Z-score entries of readable messages.
WITH {zscore_messages}
SELECT msg_offset, entry::INTEGER AS entry, symbol, "timestamp", "window", zscore_price FROM flat
