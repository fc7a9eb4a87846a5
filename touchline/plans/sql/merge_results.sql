-- The table of games after merging new, corrected and annulled results.
WITH standing AS (
    SELECT *,
           coalesce(played AND game_date IS NOT NULL AND home_team <> away_team
                    AND fthg >= 0 AND ftag >= 0, false) AS is_game
    FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
), published AS (
    SELECT DISTINCT game_id, league, season, game_date, home_team, away_team, fthg, ftag FROM game_statistics
), merged AS (
    SELECT * FROM published WHERE game_id NOT IN (SELECT game_id FROM standing WHERE is_game OR NOT played)
    UNION ALL
    SELECT game_id, league, season, game_date, home_team, away_team, fthg, ftag FROM standing WHERE is_game
)
SELECT *, 'kept' AS merge_action FROM (FROM merged INTERSECT FROM published)
UNION ALL
SELECT *, if(game_id IN (SELECT game_id FROM published), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM published)
