-- The expected final table, from points so far and the stored forecasts.
WITH open_games AS (
    SELECT DISTINCT * FROM fixtures WHERE season = '2024' AND NOT played AND home_team <> away_team
), forecasts AS (
    SELECT *
    FROM poisson_probabilities
    QUALIFY row_number() OVER (PARTITION BY league, home_team, away_team ORDER BY forecast_id) = 1
), usable AS (
    SELECT *
    FROM forecasts
    WHERE isfinite(win + draw + loose) AND least(win, draw, loose) >= 0 AND greatest(win, draw, loose) <= 100
), games_left AS (
    SELECT league, game_id, unnest([home_team, away_team]) AS team,
           unnest([(3 * win + draw) / 100, (3 * loose + draw) / 100]) AS expected
    FROM open_games LEFT JOIN usable USING (league, home_team, away_team)
), teams AS (
    SELECT league, team, coalesce(arg_max(pts, match_day) FILTER (pts IS NOT NULL), 0) AS points,
           avg(res) AS pace
    FROM (SELECT DISTINCT * FROM team_games WHERE season = '2024')
    GROUP BY league, team
), projected AS (
    SELECT league, team, points, count(game_id) AS games_left, count(expected) AS forecast_games,
           points + sum(if(game_id IS NULL, 0, coalesce(expected, pace))) AS projected_points
    FROM teams LEFT JOIN games_left USING (league, team)
    GROUP BY league, team, points
)
SELECT *, row_number() OVER (
           PARTITION BY league ORDER BY round(projected_points, 6) DESC, team) AS projected_ranking
FROM projected
