-- The three likeliest pairings per market in every league, also ranked across leagues.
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
)
SELECT league, market, place,
       row_number() OVER (
           PARTITION BY market ORDER BY s.chance DESC NULLS LAST, league, place) AS overall_place,
       forecast_id, home_team, away_team, round_even(s.chance::DECIMAL(38, 12), 2)::DOUBLE AS chance
FROM suggestions s
