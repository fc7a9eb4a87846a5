-- The verdict on every report of both raw feeds.
WITH reports AS (
    SELECT 'match_reports' AS feed, *, count(*) AS copies FROM match_reports GROUP BY ALL
    UNION ALL
    SELECT 'result_updates', *, count(*) FROM result_updates GROUP BY ALL
)
SELECT feed, report_id, game_id, copies,
       CASE WHEN report_id < max(report_id) OVER (PARTITION BY feed, game_id) THEN 'superseded'
            WHEN home_team = away_team THEN 'same_team'
            WHEN NOT played THEN 'open'
            WHEN game_date IS NULL THEN 'no_date'
            WHEN fthg IS NULL OR ftag IS NULL OR fthg < 0 OR ftag < 0 THEN 'bad_score'
            ELSE 'accepted' END AS verdict,
       coalesce(hst < 0 OR ast < 0 OR hc < 0 OR ac < 0, false) AS bad_counts
FROM reports
