-- Classified records with each target that covers their report day.
-- uses: classified_contacts
SELECT c.*, t.sl_sec, t.sl_perc, t.lcr_perc, t.aht_sec
FROM classified_contacts c
LEFT JOIN client_targets t
  ON c.client = t.client AND c.call_type = t.call_type AND c.media_type = t.media_type
 AND c.start_time_msk::DATE BETWEEN t.date_start::DATE AND t.date_end::DATE
