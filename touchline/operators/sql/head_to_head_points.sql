-- Both sides' points per game and mirrored bars, by joining each record with the opponent's.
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
SELECT l.league, l.team, l.opponent,
       (3 * l.wins + l.draws) / 6 AS avg_points, (3 * r.wins + r.draws) / 6 AS opponent_avg_points,
       -l.wins AS left_wins, -l.draws AS left_draws, -l.losses AS left_losses,
       0 - l.avg_scored AS left_avg_scored, 0 - l.avg_conceded AS left_avg_conceded,
       r.wins AS right_wins, r.draws AS right_draws, r.losses AS right_losses,
       r.avg_scored AS right_avg_scored, r.avg_conceded AS right_avg_conceded
FROM rivals l JOIN rivals r ON r.league = l.league AND r.team = l.opponent AND r.opponent = l.team
