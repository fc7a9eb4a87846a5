-- How often the published percentages came true, per market and band.
WITH forecasts AS (
    SELECT *
    FROM poisson_probabilities
    QUALIFY row_number() OVER (PARTITION BY league, home_team, away_team ORDER BY forecast_id) = 1
), standing AS (
    SELECT *,
           coalesce(played AND game_date IS NOT NULL AND home_team <> away_team
                    AND fthg >= 0 AND ftag >= 0, false) AS is_game
    FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
), results AS (
    SELECT * FROM standing WHERE is_game AND game_id NOT IN (SELECT game_id FROM game_statistics)
), first_results AS (
    SELECT *
    FROM results
    QUALIFY row_number() OVER (PARTITION BY league, home_team, away_team ORDER BY game_date, game_id) = 1
), bets AS (
    SELECT unnest(['win', 'loose', 'draw', 'both_score', 'over_2_5', 'over_3_5']) AS market,
           unnest([win, loose, draw, both_score, over_2_5, over_3_5]) AS chance,
           unnest([fthg > ftag, fthg < ftag, fthg = ftag, fthg > 0 AND ftag > 0,
                   fthg + ftag > 2, fthg + ftag > 3]) AS hit
    FROM forecasts JOIN first_results USING (league, home_team, away_team)
)
SELECT market, least(floor(chance / 10), 9)::INT AS band, count(*) AS forecasts,
       count(*) FILTER (hit) AS hits, avg(chance) AS mean_chance, 100 * avg(hit::INT) AS hit_pct
FROM bets
WHERE isfinite(chance) AND chance BETWEEN 0 AND 100
GROUP BY market, band
