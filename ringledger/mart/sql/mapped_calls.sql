-- Every delivery with each dictionary version that is valid for it.
-- uses: directed_calls
SELECT c.*, d.* EXCLUDE (tenant_name, service_name, date_start, date_end)
FROM directed_calls c
LEFT JOIN service_dictionary d
  ON c.tenant_name = d.tenant_name
 AND ifnull(c.service_name, '0') = ifnull(d.service_name, '0')
 AND c.start_time BETWEEN d.date_start AND ifnull(d.date_end, TIMESTAMP '9999-12-31')
