WITH stored AS (
    SELECT 'team_games' AS table_name, season, league FROM team_games
    UNION ALL SELECT 'game_statistics', season, league FROM game_statistics
    UNION ALL SELECT 'game_sides', season, league FROM game_statistics, (VALUES ('home'), ('away'))
    UNION ALL SELECT 'fixtures', season, league FROM fixtures
    UNION ALL SELECT 'poisson_probabilities', NULL, league FROM poisson_probabilities
)
SELECT table_name, season, count(*) AS row_count, count(DISTINCT league) AS leagues
FROM stored
GROUP BY table_name, season
