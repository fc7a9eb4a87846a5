-- Both teams' records against the opponents they share, for every open fixture.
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
), records AS (
    SELECT league, season, team, opponent, count(*) AS games, sum(res) AS points, sum(gs - gc) AS difference
    FROM sides
    GROUP BY league, season, team, opponent
), open_games AS (
    SELECT DISTINCT * FROM fixtures WHERE NOT played AND home_team <> away_team
), shared AS (
    SELECT game_id, h, a
    FROM open_games f
    JOIN records h ON h.league = f.league AND h.season = f.season AND h.team = f.home_team
    JOIN records a ON a.league = f.league AND a.season = f.season AND a.team = f.away_team
    WHERE h.opponent = a.opponent
)
SELECT game_id, league, home_team, away_team, count(h.opponent) AS shared_opponents,
       coalesce(sum(h.games), 0)::BIGINT AS home_games, coalesce(sum(h.points), 0)::BIGINT AS home_points,
       coalesce(sum(h.difference), 0)::BIGINT AS home_difference,
       coalesce(sum(a.games), 0)::BIGINT AS away_games, coalesce(sum(a.points), 0)::BIGINT AS away_points,
       coalesce(sum(a.difference), 0)::BIGINT AS away_difference
FROM open_games LEFT JOIN shared USING (game_id)
GROUP BY game_id, league, home_team, away_team
