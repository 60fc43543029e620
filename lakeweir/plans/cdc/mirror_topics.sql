SELECT *
FROM change_records
WHERE regexp_full_match(topic, 'json.*')
