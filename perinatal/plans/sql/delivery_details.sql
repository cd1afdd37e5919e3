-- Per delivery record of each cohort stay: decoded method, stage lengths and sorted ';'-joined decoded lists.
WITH cohort AS (/*cohort*/),
recs AS (
    SELECT c.pat_id, c.pat_enc_csn_id, d.*
    FROM deliveries d JOIN cohort c ON d.delivery_date_csn = c.pat_enc_csn_id
    WHERE d.ob_del_epis_type_c = 10
),
items AS (
    SELECT summary_block_id, 'induction' AS out, 'induction' AS category, unnest(ob_del_induction_c) AS code FROM recs
    UNION ALL SELECT summary_block_id, 'augmentation', 'augmentation', unnest(ob_del_augment_c) FROM recs
    UNION ALL SELECT summary_block_id, 'placenta_removal', 'placenta_removal', unnest(del_placenta_rm_c) FROM recs
    UNION ALL SELECT summary_block_id, 'presentation', 'presentation', unnest(del_presentation_c) FROM recs
    UNION ALL SELECT summary_block_id, 'episiotomy', 'episiotomy', unnest(ob_del_episio_c) FROM recs
    UNION ALL SELECT summary_block_id, 'lacerations', 'laceration', unnest(ob_del_lacer_c) FROM recs
    UNION ALL SELECT summary_block_id, 'anesthesia_type', 'anesthesia_method', unnest(del_anesth_method_c) FROM recs
),
named AS (
    SELECT i.summary_block_id, i.out, n.name
    FROM items i JOIN code_names n ON n.category = i.category AND n.code = i.code
),
lists AS (
    SELECT summary_block_id, out, string_agg(name, ';' ORDER BY name) AS names
    FROM named GROUP BY summary_block_id, out
)
SELECT r.pat_id, r.pat_enc_csn_id, r.summary_block_id AS delivery_episode_id,
    (SELECT names FROM lists l WHERE l.summary_block_id = r.summary_block_id AND l.out = 'induction') AS induction,
    (SELECT names FROM lists l WHERE l.summary_block_id = r.summary_block_id AND l.out = 'augmentation') AS augmentation,
    (SELECT min(name) FROM code_names n WHERE n.category = 'delivery_type' AND n.code = r.ob_del_deliv_meth_c) AS delivery_method,
    r.ob_del_1st_stage_hr, r.ob_del_1st_stage_m, r.ob_del_2nd_stage_hr, r.ob_del_2nd_stage_m, r.ob_del_3rd_stage_m,
    (SELECT names FROM lists l WHERE l.summary_block_id = r.summary_block_id AND l.out = 'placenta_removal') AS placenta_removal,
    (SELECT names FROM lists l WHERE l.summary_block_id = r.summary_block_id AND l.out = 'presentation') AS presentation,
    (SELECT names FROM lists l WHERE l.summary_block_id = r.summary_block_id AND l.out = 'episiotomy') AS episiotomy,
    (SELECT names FROM lists l WHERE l.summary_block_id = r.summary_block_id AND l.out = 'lacerations') AS lacerations,
    (SELECT names FROM lists l WHERE l.summary_block_id = r.summary_block_id AND l.out = 'anesthesia_type') AS anesthesia_type
FROM recs r
