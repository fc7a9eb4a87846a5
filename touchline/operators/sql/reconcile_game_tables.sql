-- Where the per-game and the per-team dataset disagree.
WITH sides AS (
    SELECT league, season, game_number, unnest([home_team, away_team]) AS team,
           unnest([fthg, ftag]) AS gs, unnest([ftag, fthg]) AS gc
    FROM (SELECT DISTINCT * FROM game_statistics)
), by_game AS (
    SELECT league, season, game_number, team, count(*) AS n, min(gs) AS gs, min(gc) AS gc
    FROM sides
    GROUP BY ALL
), by_team AS (
    SELECT league, season, game_number, team, count(*) AS n, min(gs) AS gs, min(gc) AS gc
    FROM (SELECT DISTINCT * FROM team_games)
    GROUP BY ALL
)
SELECT league, season, game_number, team,
       CASE WHEN t.n IS NULL THEN 'no_team_row'
            WHEN g.n IS NULL THEN 'no_game_row'
            WHEN t.n > 1 OR g.n > 1 THEN 'ambiguous'
            WHEN t.gs IS DISTINCT FROM g.gs OR t.gc IS DISTINCT FROM g.gc THEN 'goals_differ' END AS problem,
       coalesce(g.n, 0) AS game_sides, coalesce(t.n, 0) AS team_rows
FROM by_game g FULL JOIN by_team t USING (league, season, game_number, team)
WHERE problem IS NOT NULL
