-- The team rows that newly played games append.
WITH standing AS (
    SELECT *,
           coalesce(played AND game_date IS NOT NULL AND home_team <> away_team
                    AND fthg >= 0 AND ftag >= 0, false) AS is_game
    FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
), results AS (
    SELECT * FROM standing WHERE is_game AND game_id NOT IN (SELECT game_id FROM game_statistics)
), sides AS (
    SELECT *, CASE WHEN gs > gc THEN 3 WHEN gs = gc THEN 1 ELSE 0 END AS res
    FROM (
        SELECT *, 'home' AS venue, home_team AS team, away_team AS opponent, fthg AS gs, ftag AS gc
        FROM results
        UNION ALL
        SELECT *, 'away', away_team, home_team, ftag, fthg FROM results
    )
), stored AS (
    SELECT league, season, team, max(match_day) AS last_day,
           arg_max(pts, match_day) FILTER (pts IS NOT NULL) AS last_pts,
           arg_max(gscum, match_day) FILTER (gscum IS NOT NULL) AS last_gscum,
           arg_max(gccum, match_day) FILTER (gccum IS NOT NULL) AS last_gccum
    FROM team_games
    GROUP BY league, season, team
)
SELECT game_id, league, season, team, coalesce(last_day, 0) + row_number() OVER so_far AS match_day,
       res, gs, gc, (coalesce(last_pts, 0) + sum(res) OVER so_far)::BIGINT AS pts,
       (coalesce(last_gscum, 0) + sum(gs) OVER so_far)::BIGINT AS gscum,
       (coalesce(last_gccum, 0) + sum(gc) OVER so_far)::BIGINT AS gccum, gscum - gccum AS gd
FROM sides LEFT JOIN stored USING (league, season, team)
WINDOW so_far AS (PARTITION BY league, season, team ORDER BY game_date, game_id)
