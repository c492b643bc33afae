-- uses: classified_contacts
SELECT call_id, client, call_type,
       if(by_times AND talk_time > 0 AND media_type IS DISTINCT FROM 'EMAIL', 1, 0) AS flag_with_talk,
       if(by_times AND talk_time = 0, 1, 0) AS flag_no_talk,
       if(pending_time = 0 AND queue_time = 0, flag_no_talk, 0) AS flag_no_talk_no_ring_no_que,
       if(pending_time = 0 AND queue_time > 0, flag_no_talk, 0) AS flag_no_talk_no_ring_with_que,
       if(pending_time > 0, flag_no_talk, 0) AS flag_no_talk_with_ring,
       if(waited BETWEEN 1 AND 4, flag_no_talk, 0) AS flag_no_talk_with_que_short,
       if(waited <= 4 AND ending IN ('queue', 'ringing', 'busy'), 1, 0) AS flag_lost_que_short,
       if(call_type = 'out' AND operator_id IS NULL AND talk_time = 0 AND ending IN ('system', 'menu'), 1, 0)
           AS flag_out_autodial,
       if(call_type = 'out' AND operator_id IS NOT NULL, 1, 0) AS flag_out_manual_call
FROM classified_contacts
