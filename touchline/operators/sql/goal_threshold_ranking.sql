-- This season's teams by their share of games with more than 2.5 goals.
WITH teams AS (
    SELECT league, team, count(*) FILTER (gs + gc > 2.5) AS hits,
           max(max(match_day)) OVER (PARTITION BY league) AS last_day
    FROM team_games
    WHERE season = '2024'
    GROUP BY league, team
), shares AS (
    SELECT *, nullif(if(last_day = 38, 38, last_day + 1), 0) AS denominator,
           round_even((100 * hits / denominator)::DECIMAL(38, 12), 1)::DOUBLE AS share
    FROM teams
)
SELECT league, row_number() OVER (PARTITION BY league ORDER BY share, team) AS place, team, share FROM shares
