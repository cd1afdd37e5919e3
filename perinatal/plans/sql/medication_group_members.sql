-- Each catalog medication flagged with the configured drug classes.
SELECT medication_id, name,
    CASE WHEN lower(generic_name) LIKE 'insulin%' THEN 1 ELSE 0 END AS insulin,
    CASE WHEN lower(generic_name) LIKE 'oxytocin%' THEN 1 ELSE 0 END AS oxytocin,
    CASE WHEN medication_id = 126576 THEN 1 ELSE 0 END AS magnesium,
    CASE WHEN simple_generic_c = '1692' THEN 1 ELSE 0 END AS terbutaline,
    CASE WHEN simple_generic_c IN ('163', '11701') THEN 1 ELSE 0 END AS nifedipine,
    CASE WHEN simple_generic_c IN ('10591', '2807', '2808') THEN 1 ELSE 0 END AS indomethacin,
    CASE WHEN simple_generic_c = '2336' THEN 1 ELSE 0 END AS steroid,
    CASE WHEN simple_generic_c = '957' THEN 1 ELSE 0 END AS cytotec,
    CASE WHEN (list_contains(grouper_ids, 4080000030) OR list_contains(grouper_ids, 4080000016))
              AND simple_generic_c NOT IN ('3015', '9766', '3011', '3014', '3010') THEN 1 ELSE 0 END AS antibiotic,
    CASE WHEN list_contains(grouper_ids, 4080100032) THEN 1 ELSE 0 END AS anticoagulant
FROM medication_catalog
