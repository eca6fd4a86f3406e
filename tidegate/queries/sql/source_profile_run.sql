WITH volume AS (SELECT '' AS subject, * FROM ({{profile_volume}})),
completeness AS (SELECT '' AS subject, * FROM ({{profile_completeness}})),
ranges AS (SELECT '' AS subject, * FROM ({{profile_ranges}})),
statuses AS (SELECT * RENAME (order_status AS subject) FROM ({{profile_status}})),
lifecycle AS (SELECT '' AS subject, * FROM ({{profile_lifecycle}})),
collisions AS (SELECT * RENAME (identifier_name AS subject) FROM ({{profile_collisions}})),
density AS (SELECT '' AS subject, * FROM ({{profile_watermark_density}})),
measures AS (
    SELECT 'volume' AS section, * FROM ({{long_form volume}})
    UNION ALL SELECT 'completeness', * FROM ({{long_form completeness}})
    UNION ALL SELECT 'ranges', * FROM ({{long_form ranges}})
    UNION ALL SELECT 'status', * FROM ({{long_form statuses}})
    UNION ALL SELECT 'lifecycle', * FROM ({{long_form lifecycle}})
    UNION ALL SELECT 'collisions', * FROM ({{long_form collisions}})
    UNION ALL SELECT 'watermark_density', * FROM ({{long_form density}})
)
SELECT section, subject, metric, try_cast(value AS DOUBLE) AS number_value,
    if(number_value IS NULL, value, NULL) AS text_value
FROM measures
