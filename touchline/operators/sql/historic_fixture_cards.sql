-- What was known before each game, by joining it with all earlier games of its teams.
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
), season_before AS (
    SELECT s.game_id, s.venue, count(e.game_id) AS games, coalesce(sum(e.res), 0)::BIGINT AS points,
           coalesce(sum(e.gs - e.gc), 0)::BIGINT AS difference,
           coalesce(list_sum(list(e.res ORDER BY e.game_date DESC, e.game_id DESC)[:4]), 0)::BIGINT AS recent
    FROM sides s
    LEFT JOIN sides e
        ON e.league = s.league AND e.season = s.season AND e.team = s.team AND e.game_date < s.game_date
    GROUP BY s.game_id, s.venue
), met_before AS (
    SELECT g.game_id, least(count(e.game_id), 6) AS meetings,
           coalesce(list_sum(list(e.res ORDER BY e.game_date DESC, e.game_id DESC)[:6]), 0)::BIGINT AS points
    FROM results g
    LEFT JOIN sides e
        ON e.league = g.league AND e.team = g.home_team AND e.opponent = g.away_team
       AND e.game_date < g.game_date
    GROUP BY g.game_id
)
SELECT game_id, h.games AS home_games, h.points AS home_points, h.difference AS home_difference,
       h.recent AS home_recent_points, a.games AS away_games, a.points AS away_points,
       a.difference AS away_difference, a.recent AS away_recent_points, meetings, m.points AS meeting_points,
       CASE WHEN fthg > ftag THEN 'home' WHEN fthg = ftag THEN 'draw' ELSE 'away' END AS outcome
FROM results
JOIN season_before h USING (game_id)
JOIN season_before a USING (game_id)
JOIN met_before m USING (game_id)
WHERE h.venue = 'home' AND a.venue = 'away'
