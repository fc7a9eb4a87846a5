-- Outcomes, goals and form over every team's last four rows.
WITH recent AS (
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
)
SELECT * FROM recent
