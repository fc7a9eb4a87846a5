-- The three likeliest exact scores of every forecast pairing.
WITH results AS (
    SELECT DISTINCT game_id, league, season, game_number, game_date, home_team, away_team, fthg, ftag
    FROM game_statistics
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
), forecasts AS (
    SELECT *
    FROM poisson_probabilities
    QUALIFY row_number() OVER (PARTITION BY league, home_team, away_team ORDER BY forecast_id) = 1
), leagues AS (
    SELECT league, avg(fthg) AS league_home, avg(ftag) AS league_away
    FROM results
    WHERE season = '2024'
    GROUP BY league
), expected AS (
    SELECT league, home_team, away_team, ht_att_strength * at_def_strength * league_home AS home_mean,
           at_att_strength * ht_def_strength * league_away AS away_mean
    FROM forecasts JOIN leagues USING (league)
    WHERE len([x FOR x IN [league_home, league_away, ht_att_strength, ht_def_strength,
                           at_att_strength, at_def_strength] IF isfinite(x) AND x > 0]) = 6
), grid AS (
    SELECT *, exp(-home_mean) * pow(home_mean, h) / factorial(h)
              * exp(-away_mean) * pow(away_mean, a) / factorial(a) AS p
    FROM (SELECT *, unnest(range(11))::INT AS a FROM (SELECT *, unnest(range(11))::INT AS h FROM expected))
), chances AS (
    SELECT *, 100 * p / sum(p) OVER (PARTITION BY league, home_team, away_team) AS chance FROM grid
)
SELECT league, home_team, away_team,
       row_number() OVER (
           PARTITION BY league, home_team, away_team ORDER BY round(chance, 9) DESC, h, a) AS place,
       h AS home_goals, a AS away_goals, chance, 100 / chance AS fair_odds
FROM chances
QUALIFY place <= 3
