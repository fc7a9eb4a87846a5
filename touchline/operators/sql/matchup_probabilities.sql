-- Each pairing's first stored forecast, rounded, with the complements of its percentages.
WITH rounded AS (
    SELECT league, home_team, away_team, count(*) OVER pairing AS stored_rows,
           round_even(if(isnan(ht_att_strength), NULL, ht_att_strength)::DECIMAL(38, 12), 2)::DOUBLE AS ht_att_strength,
           round_even(if(isnan(ht_def_strength), NULL, ht_def_strength)::DECIMAL(38, 12), 2)::DOUBLE AS ht_def_strength,
           round_even(if(isnan(at_att_strength), NULL, at_att_strength)::DECIMAL(38, 12), 2)::DOUBLE AS at_att_strength,
           round_even(if(isnan(at_def_strength), NULL, at_def_strength)::DECIMAL(38, 12), 2)::DOUBLE AS at_def_strength,
           round_even(if(isnan(win), NULL, win)::DECIMAL(38, 12), 2)::DOUBLE AS win,
           round_even(if(isnan(loose), NULL, loose)::DECIMAL(38, 12), 2)::DOUBLE AS loose,
           round_even(if(isnan(draw), NULL, draw)::DECIMAL(38, 12), 2)::DOUBLE AS draw,
           round_even(if(isnan(both_score), NULL, both_score)::DECIMAL(38, 12), 2)::DOUBLE AS both_score,
           round_even(if(isnan(over_2_5), NULL, over_2_5)::DECIMAL(38, 12), 2)::DOUBLE AS over_2_5,
           round_even(if(isnan(over_3_5), NULL, over_3_5)::DECIMAL(38, 12), 2)::DOUBLE AS over_3_5
    FROM poisson_probabilities
    WINDOW pairing AS (PARTITION BY league, home_team, away_team)
    QUALIFY forecast_id = min(forecast_id) OVER pairing
)
SELECT *, 100 - win AS not_win, 100 - loose AS not_loose, 100 - draw AS not_draw,
       100 - both_score AS not_both_score, 100 - over_2_5 AS not_over_2_5, 100 - over_3_5 AS not_over_3_5
FROM rounded
