-- Each team's games left this season and the points per game of those opponents.
WITH open_games AS (
    SELECT DISTINCT * FROM fixtures WHERE season = '2024' AND NOT played AND home_team <> away_team
), rated AS (
    SELECT league, team AS opponent, pts, match_day
    FROM team_games
    WHERE season = '2024' AND pts IS NOT NULL AND match_day > 0
    QUALIFY row_number() OVER (PARTITION BY league, team ORDER BY match_day DESC) = 1
), run_ins AS (
    SELECT league, team, count(*) AS games_left, count(*) FILTER (at_home) AS home_games_left,
           count(pts) AS rated_games, sum(pts) / sum(match_day) AS opponent_points_per_game
    FROM (
        SELECT league, home_team AS team, away_team AS opponent, true AS at_home FROM open_games
        UNION ALL
        SELECT league, away_team, home_team, false FROM open_games
    )
    LEFT JOIN rated USING (league, opponent)
    GROUP BY league, team
)
SELECT *, row_number() OVER (
           PARTITION BY league ORDER BY opponent_points_per_game DESC NULLS LAST, team) AS place
FROM run_ins
