SELECT feedback_date, count(*) AS ratings, count(*) FILTER (grade IN (1, 2)) AS complaints
FROM clean_feedback
GROUP BY ALL
