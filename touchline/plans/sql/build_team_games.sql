-- The per-team dataset, from the standing reports that are games.
WITH standing AS (
    SELECT *,
           coalesce(played AND game_date IS NOT NULL AND home_team <> away_team
                    AND fthg >= 0 AND ftag >= 0, false) AS is_game
    FROM match_reports
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
), results AS (
    SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY game_date, game_id) AS game_number
    FROM standing
    WHERE is_game
), sides AS (
    SELECT *, CASE WHEN gs > gc THEN 3 WHEN gs = gc THEN 1 ELSE 0 END AS res
    FROM (
        SELECT *, 'home' AS venue, home_team AS team, away_team AS opponent, fthg AS gs, ftag AS gc
        FROM results
        UNION ALL
        SELECT *, 'away', away_team, home_team, ftag, fthg FROM results
    )
), counted AS (
    SELECT *, if(venue = 'home', hst, ast) AS shots, if(venue = 'home', hc, ac) AS corners FROM sides
)
SELECT game_id, league, season, team, game_number, row_number() OVER so_far AS match_day, res, gs, gc,
       (sum(res) OVER so_far)::BIGINT AS pts, (sum(gs) OVER so_far)::BIGINT AS gscum,
       (sum(gc) OVER so_far)::BIGINT AS gccum, gscum - gccum AS gd,
       CASE WHEN shots >= 0 THEN shots END AS st, CASE WHEN corners >= 0 THEN corners END AS c
FROM counted
WINDOW so_far AS (PARTITION BY league, season, team ORDER BY game_date, game_id)
