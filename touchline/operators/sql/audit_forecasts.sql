WITH forecasts AS (
    SELECT forecast_id, league, home_team, away_team,
           nullif(COLUMNS(* EXCLUDE (forecast_id, league, home_team, away_team)), 'NaN'::DOUBLE)
    FROM poisson_probabilities
), suggestions AS (
    SELECT forecast_id
    FROM forecasts UNPIVOT INCLUDE NULLS (chance FOR market IN (win, both_score, over_2_5, over_3_5))
    QUALIFY row_number() OVER (
        PARTITION BY league, market ORDER BY chance DESC NULLS LAST, home_team, away_team, forecast_id
    ) <= 3
), listed AS (
    SELECT *, [ht_att_strength, ht_def_strength, at_att_strength, at_def_strength] AS strengths,
           [win, loose, draw, both_score, over_2_5, over_3_5] AS percentages
    FROM forecasts
), compared AS (
    SELECT *, row_number() OVER pairing > 1 AS is_later,
           first_value(strengths || percentages) OVER pairing IS NOT DISTINCT FROM (strengths || percentages) AS is_same
    FROM listed
    LEFT JOIN (SELECT DISTINCT league, home_team, away_team, true AS is_open FROM fixtures WHERE NOT played)
        USING (league, home_team, away_team)
    WINDOW pairing AS (PARTITION BY league, home_team, away_team ORDER BY forecast_id)
), problems AS (
    SELECT forecast_id, league, unnest([
        CASE WHEN is_open IS NULL THEN 'stale' END,
        CASE WHEN is_later THEN if(is_same, 'repeated', 'conflicting') END,
        CASE WHEN list_count(strengths || percentages) < 10 THEN 'incomplete' END,
        CASE WHEN list_min(strengths || percentages) < 0 OR list_max(percentages) > 100 OR isinf(list_max(strengths))
             THEN 'out_of_range' END,
        CASE WHEN isfinite(win) AND isfinite(draw) AND isfinite(loose) AND abs(win + draw + loose - 100) > 1.5
             THEN 'bad_sum' END,
        CASE WHEN over_3_5 > over_2_5 THEN 'bad_order' END
    ]) AS problem
    FROM compared
)
SELECT forecast_id, problem, league,
       (SELECT count(*) FROM suggestions WHERE suggestions.forecast_id = problems.forecast_id) AS suggested
FROM problems
WHERE problem IS NOT NULL
