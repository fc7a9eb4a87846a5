-- Every team's previous-four averages as one series over home and away games.
WITH sides AS (
    SELECT *, home_team AS team, 'home' AS venue, [hpkgs, hpkgc, hpkst, hpkc] AS averages FROM game_statistics
    UNION ALL
    SELECT *, away_team, 'away', [apkgs, apkgc, apkst, apkc] FROM game_statistics
), points AS (
    SELECT *, unnest(['scored', 'conceded', 'shots_on_target', 'corners']) AS metric,
           unnest(averages) AS metric_value
    FROM sides
)
SELECT league, season, team, metric,
       4 + row_number() OVER (
           PARTITION BY league, season, team, metric ORDER BY game_number, game_id, venue DESC) AS match_day,
       game_id, venue, metric_value
FROM points
WHERE NOT isnan(metric_value)
