-- Bounds on each team's finish, by comparing it with every other team of its league.
WITH open_games AS (
    SELECT DISTINCT * FROM fixtures WHERE season = '2024' AND NOT played AND home_team <> away_team
), teams AS (
    SELECT league, team, coalesce(arg_max(pts, match_day) FILTER (pts IS NOT NULL), 0) AS points
    FROM team_games
    WHERE season = '2024'
    GROUP BY league, team
), spans AS (
    SELECT league, team, points, count(game_id) AS games_left, points + 3 * count(game_id) AS max_points
    FROM teams
    LEFT JOIN (SELECT league, game_id, unnest([home_team, away_team]) AS team FROM open_games)
        USING (league, team)
    GROUP BY league, team, points
), bounds AS (
    SELECT own.*,
           1 + count(*) FILTER (other.team <> own.team AND other.points > own.max_points) AS best_finish,
           1 + count(*) FILTER (other.team <> own.team AND other.max_points >= own.points) AS worst_finish
    FROM spans own JOIN spans other ON other.league = own.league
    GROUP BY ALL
)
SELECT *, CASE WHEN worst_finish = 1 THEN 'won' WHEN best_finish > 1 THEN 'out' ELSE 'open' END AS title_state
FROM bounds
