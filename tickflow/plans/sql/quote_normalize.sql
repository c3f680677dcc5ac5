-- Lax-checked payloads as a string symbol and a finite price, else nulls.
WITH {payloads}
SELECT msg_offset, symbol, price FROM classified WHERE symbol_type IS NOT NULL AND price_type IS NOT NULL
