-- Stays connected transitively by shared episode ids (a delivery stay also carries its pregnancy episode).
WITH RECURSIVE links AS (
    SELECT DISTINCT n, v FROM (
        SELECT pat_enc_csn_id AS n, unnest(episode_ids) AS v FROM hospital_stays
        UNION ALL
        SELECT d.delivery_date_csn, d.ob_del_preg_epi_id FROM deliveries d
        WHERE d.delivery_date_csn IN (SELECT pat_enc_csn_id FROM hospital_stays)
    ) WHERE v IS NOT NULL
),
pairs AS (SELECT DISTINCT a.n AS a, b.n AS b FROM links a JOIN links b ON a.v = b.v),
reach(a, b) AS (
    SELECT a, b FROM pairs
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b
),
g AS (SELECT a AS pat_enc_csn_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT pat_enc_csn_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
