-- Every raw pass record with its product name and whether reports cover that product.
SELECT
    *,
    CASE WHEN content IS NOT NULL THEN
        trim(title, ' ' || chr(9) || chr(10) || chr(13)) || if(content = 'Campus Pass', ':Campus Pass', '')
    END AS pass_type,
    pass_type IN (
        'Monthly Pass', 'Monthly Pass:Campus Pass', '2-day Pass', 'Quarterly Pass', 'Semester Pass',
        'Yearly Pass', 'Group Pass'
    ) AS is_listed
FROM raw_passes
