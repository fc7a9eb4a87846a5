-- Listed teams' home averages beside their away averages.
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
), bars AS (
    SELECT league, season, team, unnest(['scored', 'conceded']) AS metric,
           unnest([avg_goal_shh, avg_goal_chh]) AS home_bar, unnest([avg_goal_saa, avg_goal_caa]) AS away_bar
    FROM (SELECT DISTINCT league, season, team FROM team_games WHERE match_day = 1)
    LEFT JOIN at_home USING (league, season, team)
    LEFT JOIN away USING (league, season, team)
)
SELECT league, season, team, metric, round_even(home_bar::DECIMAL(38, 12), 2)::DOUBLE AS home_value,
       round_even(away_bar::DECIMAL(38, 12), 2)::DOUBLE AS away_value,
       row_number() OVER (
           PARTITION BY league, season, metric ORDER BY home_bar DESC NULLS LAST, team) AS place
FROM bars
