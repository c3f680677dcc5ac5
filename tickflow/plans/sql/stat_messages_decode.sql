-- Statistics entries of readable messages, array or single-object form.
WITH {stat_messages}
SELECT msg_offset, entry::INTEGER AS entry, symbol, "timestamp", "window", avg_price, std_price FROM flat
