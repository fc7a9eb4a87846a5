WITH sides AS (
    SELECT league, season, game_number, game_id, 0 AS side, home_team AS team, [hpkgs, hpkgc, hpkst, hpkc] AS figures
    FROM game_statistics
    UNION ALL
    SELECT league, season, game_number, game_id, 1, away_team, [apkgs, apkgc, apkst, apkc] FROM game_statistics
), points AS (
    SELECT *, unnest(['scored', 'conceded', 'shots_on_target', 'corners']) AS metric, unnest(figures) AS metric_value
    FROM sides
)
SELECT request_id, team, metric,
       4 + row_number() OVER (PARTITION BY request_id, team, metric ORDER BY game_number, game_id, side) AS match_day,
       game_id, metric_value
FROM chart_requests AS r
JOIN points AS p ON p.league = r.league AND p.season = string_split(r.season_label, '/')[2]
WHERE NOT isnan(metric_value) AND (list_contains(teams, 'All') OR list_contains(teams, team))
