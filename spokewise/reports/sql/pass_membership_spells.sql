WITH valid AS (
    SELECT * FROM clean_passes WHERE user_id IS NOT NULL AND start_date <= end_date
), days AS (
    SELECT DISTINCT user_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS covered
    FROM valid
), spells AS (
    SELECT user_id, min(covered) AS spell_start, max(covered) AS spell_end
    FROM (SELECT *, covered - row_number() OVER (PARTITION BY user_id ORDER BY covered)::INT AS run FROM days)
    GROUP BY user_id, run
)
SELECT
    s.user_id, spell_start, spell_end,
    count(*) AS pass_records,
    sum(money)::DOUBLE AS revenue,
    (
        SELECT count(*) FROM clean_trips t WHERE t.user_id = s.user_id AND trip_date BETWEEN spell_start AND spell_end
    ) AS trips
FROM spells s
JOIN valid p ON p.user_id = s.user_id AND start_date BETWEEN spell_start AND spell_end
GROUP BY 1, 2, 3
