-- Latest result per component ordered within one month boundary before delivery, merged into analytes as text.
WITH cohort AS (/*cohort*/),
l AS (
    SELECT c.pat_id, c.pat_enc_csn_id, c.ob_delivery_date, r.order_inst, r.component_id, r.ord_value,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id, r.component_id
                           ORDER BY r.order_inst DESC NULLS LAST, r.result_time DESC NULLS LAST, r.line DESC NULLS LAST,
                                    r.ord_value DESC NULLS LAST) AS row_num
    FROM cohort c JOIN lab_results r ON r.pat_id = c.pat_id
        AND r.order_inst <= c.ob_delivery_date AND date_diff('month', r.order_inst, c.ob_delivery_date) <= 1
)
SELECT pat_id,
    max(CASE WHEN component_id IN (93, 10624, 10477, 4570) THEN ord_value END) AS hemoglobin,
    max(CASE WHEN component_id IN (244, 5510, 10629) THEN ord_value END) AS hematocrit,
    max(CASE WHEN component_id IN (1576930, 10208) THEN ord_value END) AS mch,
    max(CASE WHEN component_id IN (1576932) THEN ord_value END) AS mchc,
    max(CASE WHEN component_id IN (1576934) THEN ord_value END) AS mcv,
    max(CASE WHEN component_id IN (1534437, 10638, 6807) THEN ord_value END) AS rdwcv,
    max(CASE WHEN component_id IN (264, 10637, 6806) THEN ord_value END) AS rdwsd,
    max(CASE WHEN component_id IN (1577876, 10621) THEN ord_value END) AS wbc,
    max(CASE WHEN component_id IN (5878) THEN ord_value END) AS anc,
    max(CASE WHEN component_id IN (1577116, 10640) THEN ord_value END) AS platelet,
    max(CASE WHEN component_id IN (1537734, 5295, 11239) THEN ord_value END) AS na,
    max(CASE WHEN component_id IN (1534081, 5280, 11242, 10434) THEN ord_value END) AS k,
    max(CASE WHEN component_id IN (1534119) THEN ord_value END) AS bicarb,
    max(CASE WHEN component_id IN (1534101, 6176, 11246) THEN ord_value END) AS cl,
    max(CASE WHEN component_id IN (11250, 10432, 1526068) THEN ord_value END) AS bun,
    max(CASE WHEN component_id IN (269, 11255) THEN ord_value END) AS creat,
    max(CASE WHEN component_id IN (1526000, 11284) THEN ord_value END) AS ast,
    max(CASE WHEN component_id IN (1525870, 11282) THEN ord_value END) AS alt,
    max(CASE WHEN component_id IN (1525848, 11280) THEN ord_value END) AS ap,
    max(CASE WHEN component_id IN (1534076, 11273, 10826, 11274, 10827, 6758) THEN ord_value END) AS bili,
    max(CASE WHEN component_id IN (1558170, 11260) THEN ord_value END) AS ca,
    max(CASE WHEN component_id IN (5304) THEN ord_value END) AS ica,
    max(CASE WHEN component_id IN (11286, 10443) THEN ord_value END) AS ldh,
    max(CASE WHEN component_id IN (4649, 11258) THEN ord_value END) AS uric_acid,
    max(CASE WHEN component_id IN (5470, 10200) THEN ord_value END) AS up24h,
    max(CASE WHEN component_id IN (1558034, 885, 5268, 11229) AND date_diff('hour', order_inst, ob_delivery_date) <= 24
             THEN ord_value END) AS max_glucose,
    pat_enc_csn_id
FROM l WHERE row_num = 1
GROUP BY pat_id, pat_enc_csn_id
