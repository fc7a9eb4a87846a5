-- Rank, points, outcomes, goals and form of every team and season.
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
)
SELECT league, season, team, ranking, pts AS points, wins, draws, losses, gscum AS scored, gccum AS conceded,
       gscum - gccum AS difference, round_even(if(isnan(form), NULL, form)::DECIMAL(38, 12), 3)::DOUBLE AS form
FROM records JOIN latest USING (league, season, team)
