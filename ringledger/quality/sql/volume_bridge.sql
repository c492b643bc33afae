-- uses: current_calls, targeted_contacts
WITH staged AS (
    SELECT tenant_name, start_time_msk, call_type, disposition, false AS listed_chat, 1 AS stage FROM current_calls
    UNION ALL SELECT tenant_name, start_time_msk, call_type, disposition, false, 2 FROM directed_calls
    UNION ALL SELECT tenant_name, start_time_msk, call_type, disposition, false, 3 FROM mapped_calls
    UNION ALL SELECT tenant_name, start_time_msk, call_type, disposition, listed_chat, 4 FROM targeted_contacts
)
SELECT tenant_name, date_trunc('month', start_time_msk)::DATE AS report_month,
       count(*) FILTER (stage = 1) AS calls,
       count(*) FILTER (stage = 2) - count(*) FILTER (stage = 1) AS from_redelivery,
       count(*) FILTER (stage = 3) - count(*) FILTER (stage = 2) AS from_dictionary,
       count(*) FILTER (stage = 4 AND NOT listed_chat) - count(*) FILTER (stage = 3) AS from_targets,
       count(*) FILTER (listed_chat) AS from_conferenced_chats,
       count(*) FILTER (stage = 4) AS mart_volume
FROM staged JOIN end_codes ON disposition IS NOT DISTINCT FROM code
WHERE call_type IN ('in', 'out') AND (ending NOT IN ('callback', 'conference') OR listed_chat)
GROUP BY ALL
