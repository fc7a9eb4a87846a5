-- The league table after every match day, with each team's rise or fall.
WITH days AS (
    SELECT DISTINCT league, season, match_day FROM team_games
), carried AS (
    SELECT d.league, d.season, d.match_day, t.team, t.pts, t.gd, t.gscum
    FROM days d
    JOIN team_games t ON t.league = d.league AND t.season = d.season AND t.match_day <= d.match_day
    QUALIFY row_number() OVER (
        PARTITION BY d.league, d.season, d.match_day, t.team ORDER BY t.match_day DESC) = 1
), ranked AS (
    SELECT league, season, match_day, team,
           row_number() OVER (
               PARTITION BY league, season, match_day
               ORDER BY pts DESC NULLS LAST, gd DESC NULLS LAST, gscum DESC NULLS LAST, team) AS ranking,
           pts AS points, gd AS difference, gscum AS scored
    FROM carried
)
SELECT *, lag(ranking) OVER (PARTITION BY league, season, team ORDER BY match_day) - ranking AS places_gained
FROM ranked
