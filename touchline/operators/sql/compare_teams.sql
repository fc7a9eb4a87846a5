-- The chosen metric by match day for the teams of every request.
SELECT DISTINCT request_id, r.league, season, stat, team, match_day,
       CASE stat WHEN 'Points' THEN pts WHEN 'Goal Scored' THEN gscum WHEN 'Goal Conceded' THEN gccum
                 WHEN 'Goal difference' THEN gd ELSE if(isnan(form), NULL, form) END AS metric_value
FROM chart_requests r
JOIN team_games t ON t.league = r.league AND t.season = string_split(season_label, '/')[2]
WHERE stat IN ('Points', 'Goal Scored', 'Goal Conceded', 'Goal difference', 'Form')
  AND list_has_any(teams, ['All', team])
