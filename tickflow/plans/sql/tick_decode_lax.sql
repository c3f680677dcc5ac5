-- Every payload decoded leniently; the receipt time is never used.
WITH {payloads}
SELECT msg_offset, symbol, price, own_time AS event_time FROM classified
