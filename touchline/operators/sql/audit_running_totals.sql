-- The team_games values that don't follow from the row's goals and the row before it.
WITH expected AS (
    SELECT *, lag(match_day, 1, 0) OVER history + 1 AS next_day,
           [next_day,
            CASE WHEN match_day = next_day THEN lag(pts, 1, 0) OVER history + res END,
            CASE WHEN match_day = next_day THEN lag(gscum, 1, 0) OVER history + gs END,
            CASE WHEN match_day = next_day THEN lag(gccum, 1, 0) OVER history + gc END,
            gscum - gccum,
            CASE WHEN gs > gc THEN 3 WHEN gs = gc THEN 1 WHEN gs < gc THEN 0 END] AS expectations
    FROM (SELECT DISTINCT * FROM team_games)
    WINDOW history AS (PARTITION BY league, season, team ORDER BY match_day)
), checks AS (
    SELECT league, season, team, match_day,
           unnest(['match_day', 'pts', 'gscum', 'gccum', 'gd', 'res']) AS checked_column,
           unnest([match_day, pts, gscum, gccum, gd, res]) AS stored_value,
           unnest(expectations) AS expected_value
    FROM expected
)
SELECT * FROM checks WHERE stored_value <> expected_value
