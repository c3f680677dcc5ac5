-- Rejected payloads with the first failing reason.
WITH {payloads}
SELECT msg_offset, value, reason FROM classified WHERE reason IS NOT NULL
