-- Every past game's Poisson forecast from the days before it, with its Brier score.
WITH results AS (
    SELECT DISTINCT game_id, league, season, game_number, game_date, home_team, away_team, fthg, ftag
    FROM game_statistics
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
), history AS (
    SELECT *, avg(fthg) OVER league_before AS league_home, avg(ftag) OVER league_before AS league_away,
           avg(fthg) OVER home_before * avg(fthg) OVER away_before / league_home AS home_mean,
           avg(ftag) OVER away_before * avg(ftag) OVER home_before / league_away AS away_mean
    FROM results
    WINDOW league_before AS (PARTITION BY league, season ORDER BY game_date
                             RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           home_before AS (PARTITION BY league, season, home_team ORDER BY game_date
                           RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           away_before AS (PARTITION BY league, season, away_team ORDER BY game_date
                           RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), expected AS (
    SELECT * FROM history WHERE league_home > 0 AND league_away > 0 AND home_mean IS NOT NULL
), grid AS (
    SELECT *, exp(-home_mean) * pow(home_mean, h) / factorial(h)
              * exp(-away_mean) * pow(away_mean, a) / factorial(a) AS p
    FROM (SELECT *, unnest(range(11))::INT AS a FROM (SELECT *, unnest(range(11))::INT AS h FROM expected))
)
SELECT game_id, league, season, home_mean, away_mean, sum(p) FILTER (h > a) / sum(p) AS p_home,
       sum(p) FILTER (h = a) / sum(p) AS p_draw, sum(p) FILTER (h < a) / sum(p) AS p_away,
       pow(p_home - (fthg > ftag)::INT, 2) + pow(p_draw - (fthg = ftag)::INT, 2)
           + pow(p_away - (fthg < ftag)::INT, 2) AS brier
FROM grid
GROUP BY game_id, league, season, home_mean, away_mean, fthg, ftag
