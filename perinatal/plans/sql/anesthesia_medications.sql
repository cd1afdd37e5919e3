-- Each administration of the configured anesthetics in the delivery stay, any time.
WITH cohort AS (/*cohort*/)
SELECT c.pat_id, c.pat_enc_csn_id, a.order_inst, a.order_med_id, m.name
FROM cohort c
JOIN medication_admins a ON a.pat_enc_csn_id = c.pat_enc_csn_id
JOIN medication_catalog m ON m.medication_id = a.medication_id
WHERE m.simple_generic_c IN ('11025', '11309', '1587', '8048', '4417', '4620', '1249')
  AND a.mar_action_c IN ('1', '6', '12', '13', '124')
