-- Race group per cohort patient ('Multiple' when mapped groups differ) and ethnicity.
WITH cohort AS (/*cohort*/),
p AS (SELECT * FROM patients WHERE pat_id IN (SELECT pat_id FROM cohort)),
r AS (
    SELECT p.pat_id,
        CASE WHEN rc = 1 THEN 'White' WHEN rc = 2 THEN 'Black' WHEN rc = 3 THEN 'American Indian'
             WHEN rc IN (4, 9, 10, 11, 12, 13, 14, 19) THEN 'Asian'
             WHEN rc IN (5, 15, 16, 17, 18, 20) THEN 'Native Hawaiian' END AS race
    FROM p LEFT JOIN (SELECT pat_id, unnest(race_c) AS rc FROM p) x ON x.pat_id = p.pat_id
)
SELECT p.pat_id,
    (SELECT CASE WHEN count(DISTINCT race) > 1 THEN 'Multiple' ELSE max(race) END FROM r WHERE r.pat_id = p.pat_id) AS race,
    CASE WHEN p.ethnic_group_c = 1 THEN 'Not Hispanic' WHEN p.ethnic_group_c IN (2, 5, 6, 7, 8) THEN 'Hispanic' END AS ethnicity
FROM p
