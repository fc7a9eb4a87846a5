-- Observed scorelines against those of independent Poisson goals; 5 means five or more.
WITH results AS (
    SELECT DISTINCT game_id, league, season, game_number, game_date, home_team, away_team, fthg, ftag
    FROM game_statistics
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
), seasons AS (
    SELECT league, season, count(*) AS games, avg(fthg) AS home_mean, avg(ftag) AS away_mean
    FROM results
    GROUP BY league, season
), below_five AS (
    SELECT *, [exp(-home_mean) * pow(home_mean, k) / factorial(k::INT) FOR k IN range(5)] AS home,
           [exp(-away_mean) * pow(away_mean, k) / factorial(k::INT) FOR k IN range(5)] AS away,
           unnest(range(6))::INT AS home_goals
    FROM seasons
), observed AS (
    SELECT league, season, least(fthg, 5) AS home_goals, least(ftag, 5) AS away_goals, count(*) AS n
    FROM results
    GROUP BY ALL
)
SELECT league, season, home_goals, away_goals, coalesce(n, 0) AS observed,
       games * coalesce(home[home_goals + 1], 1 - list_sum(home))
             * coalesce(away[away_goals + 1], 1 - list_sum(away)) AS expected
FROM (SELECT *, unnest(range(6))::INT AS away_goals FROM below_five)
LEFT JOIN observed USING (league, season, home_goals, away_goals)
