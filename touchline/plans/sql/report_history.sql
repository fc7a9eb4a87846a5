WITH reports AS (
    SELECT DISTINCT 'match_reports' AS feed, * FROM match_reports
    UNION ALL
    SELECT DISTINCT 'result_updates', * FROM result_updates
), states AS (
    SELECT *, (league, season, game_date, home_team, away_team, played, fthg, ftag) AS state FROM reports
), compared AS (
    SELECT *,
           lag(state) OVER in_order IS DISTINCT FROM state AS opens,
           max(reported_at) OVER in_order AS valid_from,
           row_number() OVER in_order AS number,
           count(*) OVER (PARTITION BY feed, game_id) AS n_reports
    FROM states
    WINDOW in_order AS (PARTITION BY feed, game_id ORDER BY report_id)
)
SELECT feed, game_id, row_number() OVER in_order AS version, report_id,
       league, season, game_date, home_team, away_team, played, fthg, ftag,
       coalesce(lead(number) OVER in_order, n_reports + 1) - number AS reports,
       valid_from, lead(valid_from) OVER in_order AS valid_to,
       CASE WHEN number = 1 THEN 'first'
            WHEN played <> lag(played) OVER in_order THEN if(played, 'result', 'annulled')
            ELSE if(played, 'corrected', 'replanned') END AS change_kind
FROM compared
WHERE opens
WINDOW in_order AS (PARTITION BY feed, game_id ORDER BY report_id)
