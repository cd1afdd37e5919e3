-- Distinct blood-product units started at or after delivery in the delivery stay, by product.
WITH cohort AS (/*cohort*/)
SELECT c.pat_id, c.pat_enc_csn_id,
    count(DISTINCT CASE WHEN u.proc_id = 58666 THEN u.blood_unit_num END) AS rbc,
    count(DISTINCT CASE WHEN u.proc_id = 58667 THEN u.blood_unit_num END) AS platelets,
    count(DISTINCT CASE WHEN u.proc_id = 58669 THEN u.blood_unit_num END) AS ffp,
    count(DISTINCT CASE WHEN u.proc_id = 58670 THEN u.blood_unit_num END) AS cryo
FROM cohort c JOIN blood_units u ON u.pat_enc_csn_id = c.pat_enc_csn_id
WHERE u.order_status_c <> 4 AND u.future_or_stand IS NULL AND u.blood_start_instant >= c.ob_delivery_date
GROUP BY c.pat_id, c.pat_enc_csn_id
