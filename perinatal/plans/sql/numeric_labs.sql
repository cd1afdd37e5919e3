-- Pre-delivery analytes as numbers: latest numeric value across synonym components; greatest glucose within 24 hour boundaries.
WITH cohort AS (/*cohort*/),
l AS (
    SELECT c.pat_id, c.pat_enc_csn_id, c.ob_delivery_date, r.order_inst, r.result_time, r.line, r.component_id,
        CAST(trim(r.ord_value) AS DOUBLE) AS x
    FROM cohort c JOIN lab_results r ON r.pat_id = c.pat_id
        AND r.order_inst <= c.ob_delivery_date AND date_diff('month', r.order_inst, c.ob_delivery_date) <= 1
    WHERE regexp_full_match(r.ord_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
),
a AS (
    SELECT *, CASE
        WHEN component_id IN (93, 10624, 10477, 4570) THEN 'hemoglobin' WHEN component_id IN (244, 5510, 10629) THEN 'hematocrit'
        WHEN component_id IN (1576930, 10208) THEN 'mch' WHEN component_id IN (1576932) THEN 'mchc'
        WHEN component_id IN (1576934) THEN 'mcv' WHEN component_id IN (1534437, 10638, 6807) THEN 'rdwcv'
        WHEN component_id IN (264, 10637, 6806) THEN 'rdwsd' WHEN component_id IN (1577876, 10621) THEN 'wbc'
        WHEN component_id IN (5878) THEN 'anc' WHEN component_id IN (1577116, 10640) THEN 'platelet'
        WHEN component_id IN (1537734, 5295, 11239) THEN 'na' WHEN component_id IN (1534081, 5280, 11242, 10434) THEN 'k'
        WHEN component_id IN (1534119) THEN 'bicarb' WHEN component_id IN (1534101, 6176, 11246) THEN 'cl'
        WHEN component_id IN (11250, 10432, 1526068) THEN 'bun' WHEN component_id IN (269, 11255) THEN 'creat'
        WHEN component_id IN (1526000, 11284) THEN 'ast' WHEN component_id IN (1525870, 11282) THEN 'alt'
        WHEN component_id IN (1525848, 11280) THEN 'ap' WHEN component_id IN (1534076, 11273, 10826, 11274, 10827, 6758) THEN 'bili'
        WHEN component_id IN (1558170, 11260) THEN 'ca' WHEN component_id IN (5304) THEN 'ica'
        WHEN component_id IN (11286, 10443) THEN 'ldh' WHEN component_id IN (4649, 11258) THEN 'uric_acid'
        WHEN component_id IN (5470, 10200) THEN 'up24h' END AS analyte,
        component_id IN (1558034, 885, 5268, 11229) AND date_diff('hour', order_inst, ob_delivery_date) <= 24 AS glucose_recent
    FROM l
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id, analyte
        ORDER BY result_time DESC NULLS LAST, order_inst DESC, line DESC NULLS LAST, x DESC) AS rn
    FROM a WHERE analyte IS NOT NULL OR glucose_recent
)
SELECT pat_id, pat_enc_csn_id,
    max(CASE WHEN analyte = 'hemoglobin' AND rn = 1 THEN x END) AS hemoglobin,
    max(CASE WHEN analyte = 'hematocrit' AND rn = 1 THEN x END) AS hematocrit,
    max(CASE WHEN analyte = 'mch' AND rn = 1 THEN x END) AS mch,
    max(CASE WHEN analyte = 'mchc' AND rn = 1 THEN x END) AS mchc,
    max(CASE WHEN analyte = 'mcv' AND rn = 1 THEN x END) AS mcv,
    max(CASE WHEN analyte = 'rdwcv' AND rn = 1 THEN x END) AS rdwcv,
    max(CASE WHEN analyte = 'rdwsd' AND rn = 1 THEN x END) AS rdwsd,
    max(CASE WHEN analyte = 'wbc' AND rn = 1 THEN x END) AS wbc,
    max(CASE WHEN analyte = 'anc' AND rn = 1 THEN x END) AS anc,
    max(CASE WHEN analyte = 'platelet' AND rn = 1 THEN x END) AS platelet,
    max(CASE WHEN analyte = 'na' AND rn = 1 THEN x END) AS na,
    max(CASE WHEN analyte = 'k' AND rn = 1 THEN x END) AS k,
    max(CASE WHEN analyte = 'bicarb' AND rn = 1 THEN x END) AS bicarb,
    max(CASE WHEN analyte = 'cl' AND rn = 1 THEN x END) AS cl,
    max(CASE WHEN analyte = 'bun' AND rn = 1 THEN x END) AS bun,
    max(CASE WHEN analyte = 'creat' AND rn = 1 THEN x END) AS creat,
    max(CASE WHEN analyte = 'ast' AND rn = 1 THEN x END) AS ast,
    max(CASE WHEN analyte = 'alt' AND rn = 1 THEN x END) AS alt,
    max(CASE WHEN analyte = 'ap' AND rn = 1 THEN x END) AS ap,
    max(CASE WHEN analyte = 'bili' AND rn = 1 THEN x END) AS bili,
    max(CASE WHEN analyte = 'ca' AND rn = 1 THEN x END) AS ca,
    max(CASE WHEN analyte = 'ica' AND rn = 1 THEN x END) AS ica,
    max(CASE WHEN analyte = 'ldh' AND rn = 1 THEN x END) AS ldh,
    max(CASE WHEN analyte = 'uric_acid' AND rn = 1 THEN x END) AS uric_acid,
    max(CASE WHEN analyte = 'up24h' AND rn = 1 THEN x END) AS up24h,
    max(CASE WHEN glucose_recent THEN x END) AS max_glucose
FROM k GROUP BY pat_id, pat_enc_csn_id
