-- JSON objects having both keys symbol and price.
WITH {payloads}
SELECT msg_offset, value FROM classified WHERE symbol_type IS NOT NULL AND price_type IS NOT NULL
