-- The five compare-teams lines of every team, one row per match day and label.
SELECT league, season, team, match_day,
       unnest(['Points', 'Goal Scored', 'Goal Conceded', 'Goal difference', 'Form']) AS stat,
       unnest([pts, gscum, gccum, gd, if(isnan(form), NULL, form)]) AS metric_value
FROM (SELECT DISTINCT * FROM team_games)
