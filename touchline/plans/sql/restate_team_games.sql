-- The team-seasons that corrected scores hit, with the changes carried through their totals.
WITH standing AS (
    SELECT *,
           coalesce(played AND game_date IS NOT NULL AND home_team <> away_team
                    AND fthg >= 0 AND ftag >= 0, false) AS is_game
    FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
), corrected_sides AS (
    SELECT game_id, g.league, g.season, g.game_number, unnest([g.home_team, g.away_team]) AS team,
           unnest([u.fthg, u.ftag]) AS new_gs, unnest([u.ftag, u.fthg]) AS new_gc
    FROM standing u JOIN game_statistics g USING (game_id)
    WHERE is_game AND g.home_team <> g.away_team
      AND (g.fthg IS DISTINCT FROM u.fthg OR g.ftag IS DISTINCT FROM u.ftag)
), hits AS (
    SELECT *, CASE WHEN new_gs > new_gc THEN 3 WHEN new_gs = new_gc THEN 1 ELSE 0 END AS new_res
    FROM corrected_sides
    QUALIFY row_number() OVER (PARTITION BY league, season, game_number, team ORDER BY game_id DESC) = 1
), changes AS (
    SELECT *, coalesce(new_res - res, 0) AS more_pts, coalesce(new_gs - coalesce(gs, 0), 0) AS more_gs,
           coalesce(new_gc - coalesce(gc, 0), 0) AS more_gc
    FROM (SELECT DISTINCT * FROM team_games) LEFT JOIN hits USING (league, season, game_number, team)
)
SELECT league, season, team, match_day,
       coalesce(new_res, res) AS res, coalesce(new_gs, gs) AS gs, coalesce(new_gc, gc) AS gc,
       (pts + sum(more_pts) OVER so_far)::BIGINT AS pts,
       (gscum + sum(more_gs) OVER so_far)::BIGINT AS gscum,
       (gccum + sum(more_gc) OVER so_far)::BIGINT AS gccum,
       (gd + sum(more_gs - more_gc) OVER so_far)::BIGINT AS gd, game_id IS NOT NULL AS corrected
FROM changes
WINDOW so_far AS (PARTITION BY league, season, team ORDER BY match_day)
QUALIFY count(game_id) OVER (PARTITION BY league, season, team) > 0
