-- The published suggestions, settled by each pairing's earliest new result.
WITH suggestions AS (
    SELECT *, row_number() OVER (
               PARTITION BY league, market
               ORDER BY chance DESC NULLS LAST, home_team, away_team, forecast_id) AS place
    FROM (
        SELECT league, home_team, away_team, forecast_id, market, if(isnan(stored), NULL, stored) AS chance
        FROM poisson_probabilities
        UNPIVOT INCLUDE NULLS (stored FOR market IN (win, both_score, over_2_5, over_3_5))
    )
    QUALIFY place <= 3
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
)
SELECT league, market, place, forecast_id, game_id, fthg, ftag,
       CASE WHEN game_id IS NULL THEN 'open'
            WHEN market = 'win' AND fthg > ftag OR market = 'both_score' AND fthg > 0 AND ftag > 0
              OR market = 'over_2_5' AND fthg + ftag > 2 OR market = 'over_3_5' AND fthg + ftag > 3 THEN 'won'
            ELSE 'lost' END AS settlement
FROM suggestions LEFT JOIN first_results USING (league, home_team, away_team)
