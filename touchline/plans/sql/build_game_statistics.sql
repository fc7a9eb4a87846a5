-- The per-game dataset, from the standing reports that are games.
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
), previous_four AS (
    SELECT game_id, venue,
           CASE WHEN count(*) OVER previous = 4 THEN avg(gs) OVER previous END AS scored,
           CASE WHEN count(*) OVER previous = 4 THEN avg(gc) OVER previous END AS conceded,
           CASE WHEN count(*) FILTER (st >= 0) OVER previous = 4 THEN avg(st) OVER previous END AS shots,
           CASE WHEN count(*) FILTER (c >= 0) OVER previous = 4 THEN avg(c) OVER previous END AS corners
    FROM (SELECT *, if(venue = 'home', hst, ast) AS st, if(venue = 'home', hc, ac) AS c FROM sides)
    WINDOW previous AS (PARTITION BY league, season, team ORDER BY game_number
                        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT game_id, league, season, game_number, game_date, home_team, away_team, fthg, ftag,
       avg(fthg) OVER at_home AS avg_goal_shh, avg(ftag) OVER at_home AS avg_goal_chh,
       avg(ftag) OVER away AS avg_goal_saa, avg(fthg) OVER away AS avg_goal_caa,
       h.scored AS hpkgs, a.scored AS apkgs, h.conceded AS hpkgc, a.conceded AS apkgc,
       h.shots AS hpkst, a.shots AS apkst, h.corners AS hpkc, a.corners AS apkc
FROM results JOIN previous_four h USING (game_id) JOIN previous_four a USING (game_id)
WHERE h.venue = 'home' AND a.venue = 'away'
WINDOW at_home AS (PARTITION BY league, season, home_team ORDER BY game_number),
       away AS (PARTITION BY league, season, away_team ORDER BY game_number)
