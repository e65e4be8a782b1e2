WITH ratings AS (
    SELECT
        *,
        date_trunc('month', feedback_date)::DATE AS feedback_month,
        count(*) OVER (PARTITION BY market, date_trunc('month', feedback_date)) AS all_ratings
    FROM clean_feedback
), tagged AS (
    SELECT *, unnest(list_distinct([lower(trim(piece, ' ')) FOR piece IN string_split(feedback_options, ',')])) AS tag
    FROM ratings
    WHERE feedback_options <> 'NULL'
)
SELECT
    market, feedback_month, tag,
    count(*) AS mentions,
    count(DISTINCT [user_id]) AS users,
    avg(grade) FILTER (grade BETWEEN 1 AND 5) AS mean_grade,
    mentions / max(all_ratings) AS mention_share
FROM tagged
WHERE tag <> ''
GROUP BY 1, 2, 3
