-- How often each week's top three Poisson suggestions would have won.
WITH results AS (
    SELECT DISTINCT game_id, league, season, game_number, game_date, home_team, away_team, fthg, ftag
    FROM game_statistics
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
), history AS (
    SELECT *, avg(fthg) OVER league_before AS league_home, avg(ftag) OVER league_before AS league_away,
           avg(fthg) OVER home_before * avg(fthg) OVER away_before / league_home AS home_mean,
           avg(ftag) OVER away_before * avg(ftag) OVER home_before / league_away AS away_mean
    FROM (SELECT *, date_trunc('week', game_date) AS monday FROM results)
    WINDOW league_before AS (PARTITION BY league, season ORDER BY monday
                             RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           home_before AS (PARTITION BY league, season, home_team ORDER BY monday
                           RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           away_before AS (PARTITION BY league, season, away_team ORDER BY monday
                           RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), expected AS (
    SELECT * FROM history WHERE league_home > 0 AND league_away > 0 AND home_mean IS NOT NULL
), grid AS (
    SELECT *, exp(-home_mean) * pow(home_mean, h) / factorial(h)
              * exp(-away_mean) * pow(away_mean, a) / factorial(a) AS p
    FROM (SELECT *, unnest(range(11))::INT AS a FROM (SELECT *, unnest(range(11))::INT AS h FROM expected))
), bets AS (
    SELECT league, season, monday, game_id, unnest(['win', 'both_score', 'over_2_5', 'over_3_5']) AS market,
           unnest([sum(p) FILTER (h > a), sum(p) FILTER (h > 0 AND a > 0),
                   sum(p) FILTER (h + a > 2), sum(p) FILTER (h + a > 3)]) / sum(p) AS chance,
           unnest([fthg > ftag, fthg > 0 AND ftag > 0, fthg + ftag > 2, fthg + ftag > 3]) AS hit
    FROM grid
    GROUP BY league, season, monday, game_id, fthg, ftag
), picks AS (
    SELECT *
    FROM bets
    QUALIFY row_number() OVER (
        PARTITION BY league, season, monday, market ORDER BY round(chance, 9) DESC, game_id) <= 3
)
SELECT league, season, market, count(*) AS picks, count(*) FILTER (hit) AS hits, sum(chance) AS expected_hits
FROM picks
GROUP BY league, season, market
