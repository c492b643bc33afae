-- uses: current_calls
SELECT tenant_name, report_month,
       row_number() OVER (PARTITION BY tenant_name, report_month ORDER BY count(*) DESC, subject)::INT AS place,
       subject, count(*) AS calls,
       count(*) / sum(count(*)) OVER (PARTITION BY tenant_name, report_month) AS subject_share
FROM (
    SELECT tenant_name, date_trunc('month', start_time_msk)::DATE AS report_month,
           lower(trim(regexp_replace(custom1, '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' ')) AS subject
    FROM current_calls WHERE call_type = 'in' AND start_time IS NOT NULL
)
WHERE subject <> ''
GROUP BY tenant_name, report_month, subject
QUALIFY place <= 10
