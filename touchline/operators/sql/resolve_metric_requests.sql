-- The requested goal average of the chosen teams, beside the mean of all listed teams.
WITH listed AS (
    SELECT league, season, team,
           gscum / count(*) OVER team_rows AS scored_per_game,
           gccum / count(*) OVER team_rows AS conceded_per_game
    FROM team_games
    WINDOW team_rows AS (PARTITION BY league, season, team)
    QUALIFY row_number() OVER (team_rows ORDER BY game_number DESC, match_day DESC) = 1
        AND bool_or(match_day = 1) OVER team_rows
), at_home AS (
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
    FROM listed LEFT JOIN at_home USING (league, season, team) LEFT JOIN away USING (league, season, team)
), answers AS (
    SELECT request_id, stat, r.teams, team,
           CASE WHEN stat LIKE '%scored%home' THEN avg_goal_shh
                WHEN stat LIKE '%scored away' THEN avg_goal_saa
                WHEN stat LIKE '%scored' THEN scored_per_game
                WHEN stat LIKE '%home' THEN avg_goal_chh
                WHEN stat LIKE '%away' THEN avg_goal_caa
                ELSE conceded_per_game END AS metric_value
    FROM chart_requests r
    JOIN teams t ON t.league = r.league AND t.season = string_split(season_label, '/')[2]
    WHERE regexp_full_match(stat, 'Average goals (scored|conceded)( home| at home| away)?')
)
SELECT request_id, stat, team, metric_value, avg(metric_value) OVER (PARTITION BY request_id) AS league_mean
FROM answers
QUALIFY list_has_any(teams, ['All', team])
