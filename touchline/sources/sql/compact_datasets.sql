-- Rows per dataset and league before and after dropping repeats.
WITH kept AS (
    SELECT 'team_games' AS dataset, league, copies
    FROM (SELECT *, count(*) AS copies FROM team_games GROUP BY ALL)
    UNION ALL
    SELECT 'game_statistics', league, copies
    FROM (SELECT *, count(*) AS copies FROM game_statistics GROUP BY ALL)
    UNION ALL
    SELECT 'fixtures', league, copies FROM (SELECT *, count(*) AS copies FROM fixtures GROUP BY ALL)
    UNION ALL
    SELECT 'poisson_probabilities', league, count(*)
    FROM poisson_probabilities
    GROUP BY league, home_team, away_team
)
SELECT dataset, league, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM kept
GROUP BY dataset, league
