-- Every statistics message from the earliest.
SELECT msg_offset, ingested_at, value FROM stat_messages ORDER BY msg_offset
