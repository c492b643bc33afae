-- uses: judged_contacts, end_codes
SELECT *, flag_fcr / nullif(flag_fcr_znam, 0) AS fcr
FROM (
    SELECT start_time::DATE AS call_day, tenant_service_name AS client, media_type,
           sum(flag_fcr)::BIGINT AS flag_fcr,
           count(*) FILTER (ending IN ('completed', 'passed')) AS flag_fcr_znam
    FROM judged_contacts LEFT JOIN end_codes ON disposition = code
    WHERE call_type = 'in' AND custom1 IS NOT NULL
    GROUP BY ALL
)
