WITH readings AS (
    SELECT *, string_split(bean, ',')[3:] AS further,
           regexp_extract(attribute_name, '^(\d+)thPercentile$', 1) AS digits,
           regexp_extract(bean, '^kafka\.([^,]+):type=([^,]+),name=([^,]+)(?:,[^,=]+=[^,]+)*$',
               ['domain', 'type', 'name']) AS b
    FROM bean_readings
    WHERE job_name = 'broker' AND number_value IS NOT NULL
),
labelled AS (
    SELECT *, list_transform(further, lambda p: [
               regexp_replace(lower(split_part(p, '=', 1)), '[^a-zA-Z0-9:]+', '_', 'g'), p[strpos(p, '=') + 1:]
           ]) || if(digits <> '', [['quantile', '0.' || digits]], []) AS pairs
    FROM readings
    WHERE b.name <> '' AND (attribute_name IN ('Count', 'Value') AND len(further) <= 4 OR digits <> ''
        AND len(further) <= 2)
)
SELECT instance_name, scraped_at,
       regexp_replace(lower(concat_ws('_', 'kafka', b.domain, b.type, b.name)), '[^a-zA-Z0-9:]+', '_', 'g') AS metric,
       coalesce(array_to_string(list_transform(list_sort(pairs), lambda pair: pair[1] || '=' || pair[2]), ','), '')
           AS labels,
       number_value AS value
FROM labelled
