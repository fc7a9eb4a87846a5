-- The season selector of every league, with the match day each season has reached.
WITH selector AS (
    SELECT league, unnest(range(2006, 2025)) AS end_year FROM (SELECT DISTINCT league FROM team_games)
)
SELECT s.league, end_year::VARCHAR AS season, (end_year - 1) || '/' || end_year AS season_label,
       2025 - end_year AS place, max(match_day) AS last_match_day,
       CASE WHEN max(match_day) = 38 THEN 38 ELSE max(match_day) + 1 END AS current_match_day
FROM selector s LEFT JOIN team_games t ON t.league = s.league AND t.season = end_year::VARCHAR
GROUP BY s.league, end_year
