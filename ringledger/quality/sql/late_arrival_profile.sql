SELECT *, sum(calls) OVER (PARTITION BY tenant_name ORDER BY days_late) / sum(calls) OVER (PARTITION BY tenant_name)
          AS covered_share
FROM (
    SELECT tenant_name,
           greatest((loaded_at + INTERVAL 7 HOUR)::DATE - (start_time + INTERVAL 3 HOUR)::DATE, 0)::INT AS days_late,
           count(*) AS calls
    FROM (SELECT * FROM call_detail QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY loaded_at) = 1)
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
