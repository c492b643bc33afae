-- All metrics of every hourly group, with the hour as a time.
-- uses: hourly_rollup
SELECT r.dt_h, r.client, r.tenant, r.service, r.media_type, r.call_type, m.metric_order,
       CASE WHEN metric_order <= 4 THEN 'СЕРВИСНАЯ МЕТРИКА' WHEN metric_order <= 7 THEN 'ТАЙМИНГ'
            ELSE 'КОЛИЧЕСТВЕННАЯ МЕТРИКА' END AS metric_type,
       m.metric_name,
       CASE metric_order
           WHEN 1 THEN flag_sl
           WHEN 2 THEN sl_perc_chisl::DECIMAL(24, 2) * 0.01
           WHEN 3 THEN flag_lost - flag_lost_ivr - flag_lost_que_short
           WHEN 4 THEN lcr_perc_chisl::DECIMAL(24, 2) * 0.01
           WHEN 5 THEN talk_time + acw_time + if(media_type = 'EMAIL', 0, pending_time + hold_time)
           WHEN 6 THEN aht_sec_chisl
           WHEN 7 THEN queue_time + pending_time
           WHEN 8 THEN call_all
           WHEN 9 THEN flag_lost_ivr
           WHEN 10 THEN flag_answer_ivr
           WHEN 11 THEN call_all - in_menu
           WHEN 12 THEN flag_answer
           WHEN 13 THEN flag_lost_que + flag_lost_ring + flag_not_reach
           WHEN 14 THEN flag_lost_que
           WHEN 15 THEN flag_lost_ring
           WHEN 16 THEN flag_not_reach
           WHEN 17 THEN flag_lost_que_short
           WHEN 18 THEN flag_callback
           WHEN 19 THEN flag_transfer
           WHEN 20 THEN flag_not_reply
           WHEN 21 THEN flag_disconnect
           WHEN 22 THEN flag_out_autodial
       END::DECIMAL(38, 6) AS chisl,
       CASE metric_order
           WHEN 1 THEN call_all + in_menu + flag_lost_que_short
           WHEN 2 THEN if(sl_perc_chisl IS NULL, NULL, sl_perc_znam)
           WHEN 3 THEN call_all - in_menu - flag_lost_que_short
           WHEN 4 THEN if(lcr_perc_chisl IS NULL, NULL, lcr_perc_znam)
           WHEN 5 THEN flag_answer
           WHEN 6 THEN if(aht_sec_chisl IS NULL, NULL, aht_sec_znam)
           WHEN 7 THEN call_all - in_menu
       END::DECIMAL(38, 6) AS znam
FROM (
    SELECT *, flag_lost_ivr + flag_answer_ivr AS in_menu,
           call_type || ' ' || CASE WHEN media_type IN ('VOICE', 'CHAT', 'EMAIL') THEN media_type
                                    WHEN media_type IS NULL THEN 'none' ELSE 'other' END AS traffic
    FROM hourly_rollup
) r
-- Each metric's printed name, by a pattern over direction and medium.
JOIN (VALUES
    (1, 'in .*', 'SL,факт'), (2, 'in .*', 'SL,план'),
    (3, 'in (VOICE|CHAT|other)', 'LCR,факт'), (4, 'in (VOICE|CHAT|other)', 'LCR,план'),
    (5, '.*', 'AHT,факт'), (6, '.*', 'AHT,план'), (7, 'in (VOICE|CHAT)', 'AWT,факт'),
    (8, 'in VOICE', 'КОЛИЧЕСТВО ЗВОНКОВ'), (8, 'out VOICE', 'КОЛИЧЕСТВО ВЫЗОВОВ'),
    (8, 'in CHAT', 'КОЛИЧЕСТВО ЧАТОВ/SMS'), (8, 'in EMAIL', 'КОЛИЧЕСТВО ВХОДЯЩИЕ'),
    (8, 'out EMAIL', 'КОЛИЧЕСТВО ИСХОДЯЩИХ'),
    (9, 'in VOICE', 'ЗАВЕРШЕНО в IVR'), (9, 'in CHAT', 'ЗАВЕРШЕНО ЧАТОВ/SMS в IVR'),
    (10, 'in VOICE', 'ОБРАБОТАНО в IVR'), (10, 'in CHAT', 'ОБРАБОТАНО ЧАТ-БОТОМ'),
    (11, 'in VOICE', 'ПОСТУПИЛО ЗВОНКОВ'), (11, 'in CHAT', 'ПОСТУПИЛО ЧАТОВ/SMS'),
    (12, 'in VOICE', 'ПРИНЯТЫЕ'), (12, 'out VOICE', 'КОЛИЧЕСТВО ДОЗВОНОВ (руч.)'),
    (12, 'in CHAT', 'ПРИНЯТЫЕ ЧАТЫ/SMS'), (12, 'in EMAIL', 'ОБРАБОТАНО'),
    (13, 'in (VOICE|CHAT)', 'КОЛИЧЕСТВО ПОТЕРЯННЫХ'), (14, 'in (VOICE|CHAT)', 'потеряны в QUEUE'),
    (15, 'in (VOICE|CHAT)', 'потеряны в RING'), (16, 'in (VOICE|CHAT)', 'недозвоны'),
    (17, 'in (VOICE|CHAT)', 'Количество коротких потерянных(<5 сек)'), (18, 'in VOICE', 'ЗАПРОШЕН CALLBACK'),
    (19, '.* (VOICE|CHAT)', 'переведено'), (19, '.* EMAIL', 'перенаправлено'),
    (20, 'in EMAIL', 'ЗАКРЫТО БЕЗ ОТВЕТА'), (21, 'in EMAIL', 'НЕ РАСПРЕДЕЛЕНО'),
    (22, 'out VOICE', 'КОЛИЧЕСТВО АВТОДОЗВОНОВ')) m(metric_order, pattern, metric_name)
  ON regexp_full_match(r.traffic, m.pattern)
