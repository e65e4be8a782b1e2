WITH RECURSIVE states AS (
    SELECT unnest(['active', 'idle', 'lapsed']) AS state
), rider_weeks AS (
    SELECT
        t.user_id, u.market, list(DISTINCT trip_week) AS ridden,
        unnest(generate_series(min(trip_week), (SELECT max(trip_week) - 7 FROM clean_trips), INTERVAL 7 DAY))::DATE
            AS monday
    FROM clean_trips t LEFT JOIN clean_users u USING (user_id)
    WHERE t.user_id IS NOT NULL
    GROUP BY 1, 2
), steps AS (
    SELECT market, state, lead(state) OVER (PARTITION BY user_id ORDER BY monday) AS next_state
    FROM (
        SELECT
            *,
            monday - list_max([w FOR w IN ridden IF w <= monday]) AS days_away,
            CASE WHEN days_away = 0 THEN 'active' WHEN days_away <= 28 THEN 'idle' ELSE 'lapsed' END AS state
        FROM rider_weeks
    )
), chances AS (
    SELECT
        market, a.state, b.state AS target,
        coalesce(avg((next_state = b.state)::INT) FILTER (s.state = a.state), (a.state = b.state)::INT) AS chance
    FROM steps s, states a, states b
    GROUP BY 1, 2, 3
), projected AS (
    SELECT
        market, 0 AS weeks_ahead, a.state AS rider_state,
        count(*) FILTER (s.state = a.state AND next_state IS NULL)::DOUBLE AS riders
    FROM steps s, states a
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT p.market, weeks_ahead + 1, target, sum(riders * chance)
    FROM projected p JOIN chances c ON c.market IS NOT DISTINCT FROM p.market AND c.state = rider_state
    WHERE weeks_ahead < 13
    GROUP BY 1, 2, 3
)
SELECT * FROM projected
