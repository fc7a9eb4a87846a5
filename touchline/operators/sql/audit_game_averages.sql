WITH games AS (
    SELECT DISTINCT * FROM game_statistics WHERE home_team <> away_team
), sides AS (
    SELECT game_id, league, season, game_number, 'home' AS venue, home_team AS team, fthg AS scored, ftag AS conceded,
           ['avg_goal_shh', 'avg_goal_chh', 'hpkgs', 'hpkgc', 'hpkst', 'hpkc'] AS names,
           [avg_goal_shh, avg_goal_chh, hpkgs, hpkgc, hpkst, hpkc] AS stored
    FROM games
    UNION ALL
    SELECT game_id, league, season, game_number, 'away', away_team, ftag, fthg,
           ['avg_goal_saa', 'avg_goal_caa', 'apkgs', 'apkgc', 'apkst', 'apkc'],
           [avg_goal_saa, avg_goal_caa, apkgs, apkgc, apkst, apkc]
    FROM games
), previous AS (
    SELECT game_id, venue, gs, gc, st, c
    FROM sides JOIN (SELECT DISTINCT * FROM team_games) AS earlier USING (league, season, team)
    WHERE earlier.game_number < sides.game_number
    QUALIFY row_number() OVER (PARTITION BY game_id, venue ORDER BY earlier.game_number DESC, match_day DESC) <= 4
), means AS (
    SELECT game_id, venue,
           CASE WHEN count(gs) = 4 THEN avg(gs) END AS gs, CASE WHEN count(gc) = 4 THEN avg(gc) END AS gc,
           CASE WHEN count(st) = 4 THEN avg(st) END AS st, CASE WHEN count(c) = 4 THEN avg(c) END AS c
    FROM previous
    GROUP BY game_id, venue
), expectations AS (
    SELECT *, [avg(scored) OVER so_far, avg(conceded) OVER so_far, gs, gc, st, c] AS expected
    FROM sides LEFT JOIN means USING (game_id, venue)
    WINDOW so_far AS (PARTITION BY league, season, team, venue ORDER BY game_number, game_id)
), checks AS (
    SELECT game_id, unnest(names) AS checked_column, league, season,
           unnest([nullif(value, 'NaN'::DOUBLE) FOR value IN stored]) AS stored_value,
           unnest(expected) AS expected_value
    FROM expectations
)
SELECT game_id, checked_column, league, season,
       CASE WHEN stored_value IS NULL AND expected_value IS NOT NULL THEN 'missing'
            WHEN stored_value IS NOT NULL AND expected_value IS NULL THEN 'unfounded'
            WHEN abs(stored_value - expected_value) > 0.000001 THEN 'differs' END AS problem,
       stored_value, expected_value
FROM checks
WHERE problem IS NOT NULL
