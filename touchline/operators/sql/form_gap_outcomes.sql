-- Outcomes by the gap in stored form before the game.
WITH results AS (
    SELECT DISTINCT game_id, league, season, game_number, game_date, home_team, away_team, fthg, ftag
    FROM game_statistics
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
), sides AS (
    SELECT *, CASE WHEN gs > gc THEN 3 WHEN gs = gc THEN 1 ELSE 0 END AS res
    FROM (
        SELECT *, 'home' AS venue, home_team AS team, away_team AS opponent, fthg AS gs, ftag AS gc
        FROM results
        UNION ALL
        SELECT *, 'away', away_team, home_team, ftag, fthg FROM results
    )
), prior AS (
    SELECT s.game_id, s.venue, t.form
    FROM sides s
    JOIN team_games t
        ON t.league = s.league AND t.season = s.season AND t.team = s.team AND t.game_number < s.game_number
    QUALIFY row_number() OVER (
        PARTITION BY s.game_id, s.venue ORDER BY t.game_number DESC, t.match_day DESC) = 1
)
SELECT greatest(least(floor(10 * (h.form - a.form)), 9), -10)::INT AS band, count(*) AS games,
       count(*) FILTER (fthg > ftag) AS home_wins, count(*) FILTER (fthg = ftag) AS draws,
       count(*) FILTER (fthg < ftag) AS away_wins, (3 * home_wins + draws) / games AS home_points_per_game
FROM results JOIN prior h USING (game_id) JOIN prior a USING (game_id)
WHERE h.venue = 'home' AND a.venue = 'away' AND isfinite(h.form) AND isfinite(a.form)
GROUP BY band
