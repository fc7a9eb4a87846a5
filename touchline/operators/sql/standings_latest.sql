-- League tables from each team's latest running totals.
WITH latest AS (
    SELECT *
    FROM team_games
    QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY match_day DESC) = 1
)
SELECT league, season, team,
       row_number() OVER (
           PARTITION BY league, season
           ORDER BY pts DESC NULLS LAST, gd DESC NULLS LAST, gscum DESC NULLS LAST, team) AS ranking,
       match_day, pts AS points, gd AS difference, gscum AS scored, gccum AS conceded,
       if(isnan(form), NULL, form) AS form
FROM latest
