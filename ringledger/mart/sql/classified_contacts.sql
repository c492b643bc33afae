-- Inbound and outbound records with the meaning of their end code.
-- uses: mapped_calls, end_codes
SELECT *, ending = 'system' OR listed_chat AS by_times
FROM (
    SELECT c.*, ifnull(e.ending, 'new') AS ending, queue_time::BIGINT + pending_time AS waited,
           (e.ending = 'conference' AND media_type = 'CHAT' AND client = 'Brelvika') IS TRUE AS listed_chat
    FROM mapped_calls c
    LEFT JOIN end_codes e ON c.disposition IS NOT DISTINCT FROM e.code
    WHERE call_type IN ('in', 'out')
)
