-- uses: inbound_legs, end_codes
SELECT a.tenant_name AS from_tenant, a.service_name AS from_service, b.leg IS NOT NULL AS continued,
       b.tenant_name AS to_tenant, b.service_name AS to_service, count(*) AS transfers,
       count(*) FILTER (ending IN ('queue', 'ringing', 'busy')) AS lost_after
FROM inbound_legs a
LEFT JOIN inbound_legs b ON b.global_interaction_id = a.global_interaction_id AND b.leg = a.leg + 1
LEFT JOIN end_codes ON code = b.disposition
WHERE a.disposition IN ('TRANSFERRED', 'CALLER_TRANSFERRED', 'FORWARDED')
GROUP BY ALL
