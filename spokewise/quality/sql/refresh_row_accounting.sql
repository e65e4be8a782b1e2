SELECT source_name, outcome, count(*) AS row_count
FROM (
    SELECT 'users' AS source_name, if(row_number() OVER (PARTITION BY userid) = 1, 'kept', 'superseded') AS outcome
    FROM raw_users
    UNION ALL
    SELECT 'trips', CASE
        WHEN row_number() OVER (PARTITION BY t) > 1 THEN 'repeat'
        WHEN local_time IS NULL THEN 'no_time'
        ELSE if(year(local_time) = 2018, 'kept', 'other_year')
    END
    FROM (SELECT * EXCLUDE (extract_no) FROM raw_trips) t
    UNION ALL
    SELECT 'passes', CASE WHEN pass_type IS NULL THEN 'no_type' ELSE if(is_listed, 'kept', 'unlisted_type') END
    FROM typed_passes
    UNION ALL
    SELECT 'feedback', 'kept' FROM raw_feedback
    UNION ALL
    SELECT 'markets', CASE
        WHEN city IS NULL OR market IS NULL THEN 'incomplete'
        ELSE if(row_number() OVER (PARTITION BY city ORDER BY market NULLS LAST) = 1, 'kept', 'superseded')
    END
    FROM market_map
)
GROUP BY 1, 2
