-- uses: legacy_rollup
SELECT dt_d, year(dt_d)::VARCHAR AS dt_year, quarter(dt_d)::VARCHAR AS dt_quarter, month_name,
       strftime(dt_d, '%d') AS dt_day, strftime(dt_d, '%H') AS dt_hour,
       tenant_name, client, service_name, media_type, call_type,
       if(n <= 5, 'СЕРВИСНАЯ МЕТРИКА', 'ТАЙМИНГ') AS metric_type,
       if(CASE WHEN n IN (1, 2) THEN call_type = 'in'
               WHEN n = 3 THEN call_type = 'in' AND media_type <> 'EMAIL'
               WHEN n = 4 THEN true
               WHEN n IN (5, 8) THEN call_type = 'in' AND media_type = 'VOICE'
               ELSE media_type = 'VOICE' OR call_type = 'in' AND media_type IN ('EMAIL', 'CHAT') END,
          ['SL', 'SL_PLAN', 'LCR', NULL, 'FCR', 'AHT', 'AHT_PLAN', 'AWT'][n], 'NONAME') AS metric_name,
       CASE n WHEN 3 THEN flag_lost - flag_lost_ivr - flag_lost_que_short
              WHEN 6 THEN pending_time + talk_time + hold_time + acw_time
              WHEN 8 THEN queue_time + pending_time END::DECIMAL(38, 6) AS chisl,
       CASE WHEN n IN (1, 3) THEN offered - flag_lost_que_short
            WHEN n = 6 THEN flag_answer
            WHEN n = 8 THEN offered END::DECIMAL(38, 6) AS znam,
       n::VARCHAR AS metric_order
FROM (SELECT *, call_all - flag_lost_ivr - flag_answer_ivr AS offered, unnest(range(1, 9)) AS n FROM legacy_rollup)
