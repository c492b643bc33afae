-- uses: classified_contacts
SELECT call_id, client, call_type, disposition,
       (ending = 'new')::INT AS flag_new_disposition,
       (ending = 'callback')::INT AS flag_callback,
       (ending = 'conference')::INT AS flag_conferenc,
       (ending NOT IN ('new', 'callback', 'conference') OR listed_chat)::INT AS call_all,
       (ending IN ('completed', 'passed'))::INT AS flag_answer,
       (ending = 'self')::INT AS flag_answer_ivr,
       (ending = 'unreplied')::INT AS flag_not_reply,
       (ending = 'menu')::INT AS flag_lost_ivr,
       (ending = 'queue')::INT AS flag_lost_que,
       (ending = 'ringing')::INT AS flag_lost_ring,
       (ending = 'busy')::INT AS flag_not_reach,
       (ending = 'passed')::INT AS flag_transfer,
       (ending = 'system')::INT AS flag_disconnect
FROM classified_contacts
