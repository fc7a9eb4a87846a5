-- Wins, goals and points per game over the last six meetings of every pair of teams.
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
), rivals AS (
    SELECT league, team, opponent, count(*) AS meetings, count(*) FILTER (scored > conceded) AS wins,
           count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS losses,
           round_even(avg(scored)::DECIMAL(38, 12), 3)::DOUBLE AS avg_scored,
           round_even(avg(conceded)::DECIMAL(38, 12), 3)::DOUBLE AS avg_conceded
    FROM meetings
    GROUP BY league, team, opponent
)
SELECT *, (3 * wins + draws) / 6 AS avg_points FROM rivals
