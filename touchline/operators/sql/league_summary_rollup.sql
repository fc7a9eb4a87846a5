-- Home advantage and scoring by league, by season, by both and overall.
WITH results AS (
    SELECT DISTINCT game_id, league, season, game_number, game_date, home_team, away_team, fthg, ftag
    FROM game_statistics
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
), appearances AS (
    SELECT *, league AS team_league, unnest([home_team, away_team]) AS team FROM results
)
SELECT ['league_season', 'league', 'season', 'total'][grouping(a.league, a.season) + 1] AS grain,
       coalesce(a.league, '*') AS league, coalesce(a.season, '*') AS season,
       count(DISTINCT game_id) AS games, count(DISTINCT (team_league, team)) AS teams,
       100 * avg((fthg > ftag)::INT) AS home_win_pct, 100 * avg((fthg = ftag)::INT) AS draw_pct,
       100 * avg((fthg < ftag)::INT) AS away_win_pct,
       avg(fthg + ftag) AS goals_per_game, avg(fthg - ftag) AS home_edge
FROM appearances a
GROUP BY CUBE (a.league, a.season)
HAVING count(*) > 0
