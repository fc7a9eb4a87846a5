-- The last six meetings of every pair of teams, seen from each side.
WITH meetings AS (
    SELECT *, fthg || ' - ' || ftag AS score,
           row_number() OVER (
               PARTITION BY league, team, opponent ORDER BY game_date DESC, game_id DESC) AS place
    FROM (
        SELECT *, home_team AS team, away_team AS opponent, fthg AS scored, ftag AS conceded
        FROM game_statistics
        UNION ALL
        SELECT *, away_team, home_team, ftag, fthg FROM game_statistics
    )
    WHERE team <> opponent
    QUALIFY place <= 6
)
SELECT league, team, opponent, place, game_id, game_date, home_team, away_team, scored, conceded, score
FROM meetings
