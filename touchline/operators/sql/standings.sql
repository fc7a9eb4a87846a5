-- League tables ranked by each team's season maxima.
SELECT league, season, team,
       row_number() OVER (
           PARTITION BY league, season
           ORDER BY max(pts) DESC NULLS LAST, max(gd) DESC NULLS LAST,
                    max(gs) DESC NULLS LAST, max(gc) DESC NULLS LAST, team) AS ranking,
       max(pts) AS max_pts, max(gd) AS max_gd, max(gs) AS max_gs, max(gc) AS max_gc
FROM team_games
GROUP BY league, season, team
