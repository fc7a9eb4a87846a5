-- Wins, draws and losses of every team and season.
SELECT league, season, team, count(*) FILTER (res = 3) AS wins, count(*) FILTER (res = 1) AS draws,
       count(*) FILTER (res = 0) AS losses
FROM team_games
GROUP BY league, season, team
