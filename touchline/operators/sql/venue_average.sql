-- Listed teams' home and away goal averages beside the league mean.
WITH at_home AS (
    SELECT league, season, home_team AS team,
           if(isnan(avg_goal_shh), NULL, avg_goal_shh) AS avg_goal_shh,
           if(isnan(avg_goal_chh), NULL, avg_goal_chh) AS avg_goal_chh
    FROM game_statistics
    QUALIFY row_number() OVER (
        PARTITION BY league, season, home_team ORDER BY game_number DESC, game_id DESC) = 1
), away AS (
    SELECT league, season, away_team AS team,
           if(isnan(avg_goal_saa), NULL, avg_goal_saa) AS avg_goal_saa,
           if(isnan(avg_goal_caa), NULL, avg_goal_caa) AS avg_goal_caa
    FROM game_statistics
    QUALIFY row_number() OVER (
        PARTITION BY league, season, away_team ORDER BY game_number DESC, game_id DESC) = 1
), teams AS (
    SELECT *
    FROM (SELECT DISTINCT league, season, team FROM team_games WHERE match_day = 1)
    LEFT JOIN at_home USING (league, season, team)
    LEFT JOIN away USING (league, season, team)
)
SELECT *, avg(metric_value) OVER chart AS league_mean,
       row_number() OVER (chart ORDER BY metric_value DESC NULLS LAST, team) AS place
FROM teams
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (avg_goal_shh, avg_goal_chh, avg_goal_saa, avg_goal_caa))
WINDOW chart AS (PARTITION BY league, season, metric)
