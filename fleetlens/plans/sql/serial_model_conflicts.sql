SELECT serial_number, COUNT(DISTINCT model)::BIGINT AS model_texts,
       COUNT(DISTINCT upper(regexp_replace(model, '^\s+|\s+$', '', 'g')))::BIGINT AS models_ci
FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c GROUP BY serial_number HAVING COUNT(DISTINCT model) >= 2
