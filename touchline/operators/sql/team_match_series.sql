-- The team page's six lines, one row per match day and metric.
SELECT league, season, team, match_day,
       unnest(['scored', 'conceded', 'difference', 'form', 'shots_on_target', 'corners']) AS metric,
       unnest([gscum, gccum, gd, if(isnan(form), NULL, form), st, c]) AS metric_value
FROM (SELECT DISTINCT * FROM team_games)
