-- Every team's rank, totals, last four games and venue averages.
WITH records AS (
    SELECT league, season, team,
           row_number() OVER (
               PARTITION BY league, season
               ORDER BY max(pts) DESC NULLS LAST, max(gd) DESC NULLS LAST,
                        max(gs) DESC NULLS LAST, max(gc) DESC NULLS LAST, team) AS ranking,
           count(*) FILTER (res = 3) AS wins, count(*) FILTER (res = 1) AS draws,
           count(*) FILTER (res = 0) AS losses, avg(gs) AS avg_scored, avg(gc) AS avg_conceded
    FROM team_games
    GROUP BY league, season, team
), latest AS (
    SELECT *
    FROM team_games
    QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY match_day DESC) = 1
), recent AS (
    SELECT league, season, team,
           count(*) FILTER (res = 3) AS wins, count(*) FILTER (res = 1) AS draws,
           count(*) FILTER (res = 0) AS losses,
           sum(coalesce(gs, 0))::BIGINT AS scored, sum(coalesce(gc, 0))::BIGINT AS conceded,
           round_even((max(form) FILTER (age = 1 AND NOT isnan(form)))::DECIMAL(38, 12), 3)::DOUBLE AS form
    FROM (
        SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY match_day DESC) AS age
        FROM team_games
    )
    WHERE age <= 4
    GROUP BY league, season, team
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
)
SELECT league, season, team, ranking, pts AS points, records.wins, records.draws, records.losses,
       gscum AS scored, gccum AS conceded, gscum - gccum AS difference, recent.form, avg_scored, avg_conceded,
       recent.wins AS recent_wins, recent.draws AS recent_draws, recent.losses AS recent_losses,
       recent.scored AS recent_scored, recent.conceded AS recent_conceded,
       round_even(avg_goal_shh::DECIMAL(38, 12), 3)::DOUBLE AS avg_goal_shh,
       round_even(avg_goal_chh::DECIMAL(38, 12), 3)::DOUBLE AS avg_goal_chh,
       round_even(avg_goal_saa::DECIMAL(38, 12), 3)::DOUBLE AS avg_goal_saa,
       round_even(avg_goal_caa::DECIMAL(38, 12), 3)::DOUBLE AS avg_goal_caa
FROM records
JOIN latest USING (league, season, team)
JOIN recent USING (league, season, team)
LEFT JOIN at_home USING (league, season, team)
LEFT JOIN away USING (league, season, team)
