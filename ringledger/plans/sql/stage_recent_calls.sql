SELECT * FROM call_detail
WHERE start_time >= (SELECT DATE '2022-01-31' - max(day_count) FROM tables_info WHERE table_name = 'call_detail')
