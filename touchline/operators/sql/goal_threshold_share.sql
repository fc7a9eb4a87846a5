-- The share of match days on which each team's game made a goal market come true.
WITH denominators AS (
    SELECT league, season, CASE WHEN max(match_day) = 38 THEN 38 ELSE max(match_day) + 1 END AS denominator
    FROM team_games
    GROUP BY league, season
), hits AS (
    UNPIVOT (
        SELECT league, season, team,
               count(*) FILTER (gs + gc > 1.5) AS over_1_5, count(*) FILTER (gs + gc > 2.5) AS over_2_5,
               count(*) FILTER (gs + gc > 3.5) AS over_3_5, count(*) FILTER (gs > 0 AND gc > 0) AS both_score
        FROM team_games
        GROUP BY league, season, team
    ) ON over_1_5, over_2_5, over_3_5, both_score INTO NAME market VALUE hits
), shares AS (
    SELECT *, row_number() OVER (PARTITION BY league, season, market ORDER BY share, team) AS place
    FROM (
        SELECT *, round_even((100 * hits / nullif(denominator, 0))::DECIMAL(38, 12), 1)::DOUBLE AS share
        FROM hits JOIN denominators USING (league, season)
    )
)
SELECT league, season, team, market, hits, denominator, share, place FROM shares
