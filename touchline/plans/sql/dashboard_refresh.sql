-- The number of rows that each page table must have per league.
WITH parts AS (
    SELECT 'league_overview' AS page_table, league, count(DISTINCT (season, team)) AS n
    FROM team_games WHERE match_day = 1 GROUP BY league
    UNION ALL
    SELECT 'team_overview', league, count(DISTINCT (season, team, match_day)) FROM team_games GROUP BY league
    UNION ALL
    SELECT unnest(['fixture_card', 'fixture_recent_form', 'fixture_meetings']), league,
           least(count(DISTINCT game_id), 10)
    FROM fixtures WHERE NOT played GROUP BY league
    UNION ALL
    SELECT 'betting_overview', league, 7 FROM game_statistics WHERE season = '2024' GROUP BY league
    UNION ALL
    SELECT 'betting_overview', league, 4 * count(DISTINCT team)
    FROM team_games WHERE season = '2024' GROUP BY league
    UNION ALL
    SELECT 'betting_overview', league, 4 * least(count(*), 3) FROM poisson_probabilities GROUP BY league
)
SELECT page_table, league, sum(n)::BIGINT AS row_count FROM parts GROUP BY page_table, league
