-- The schedule after upserting results, moves and annulments.
WITH updates AS (
    SELECT *
    FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
)
SELECT game_id, coalesce(f.league, u.league) AS league, coalesce(f.season, u.season) AS season,
       if(report_id IS NULL, f.game_date, u.game_date) AS game_date,
       coalesce(f.home_team, u.home_team) AS home_team, coalesce(f.away_team, u.away_team) AS away_team,
       if(report_id IS NULL, f.played, u.played) AS played,
       CASE WHEN f.league IS NULL THEN 'inserted'
            WHEN report_id IS NULL THEN 'kept'
            WHEN f.game_date IS DISTINCT FROM u.game_date OR f.played IS DISTINCT FROM u.played THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM (SELECT DISTINCT * FROM fixtures) f FULL JOIN updates u USING (game_id)
