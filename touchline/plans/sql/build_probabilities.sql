-- Strengths and Poisson percentages for every open pairing of the current season.
WITH standing AS (
    SELECT *,
           coalesce(played AND game_date IS NOT NULL AND home_team <> away_team
                    AND fthg >= 0 AND ftag >= 0, false) AS is_game
    FROM match_reports
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
), results AS (
    SELECT * FROM standing WHERE is_game AND season = '2024'
), expected AS (
    SELECT league, home_team, away_team,
           h.home_goals / nullif(l.home_goals, 0) AS ht_att_strength,
           h.away_goals / nullif(l.away_goals, 0) AS ht_def_strength,
           a.away_goals / nullif(l.away_goals, 0) AS at_att_strength,
           a.home_goals / nullif(l.home_goals, 0) AS at_def_strength,
           ht_att_strength * at_def_strength * l.home_goals AS home_mean,
           at_att_strength * ht_def_strength * l.away_goals AS away_mean
    FROM (
        SELECT DISTINCT league, home_team, away_team
        FROM standing
        WHERE season = '2024' AND NOT played AND home_team <> away_team
    )
    LEFT JOIN (SELECT league, avg(fthg) AS home_goals, avg(ftag) AS away_goals
               FROM results GROUP BY ALL) l USING (league)
    LEFT JOIN (SELECT league, home_team, avg(fthg) AS home_goals, avg(ftag) AS away_goals
               FROM results GROUP BY ALL) h USING (league, home_team)
    LEFT JOIN (SELECT league, away_team, avg(fthg) AS home_goals, avg(ftag) AS away_goals
               FROM results GROUP BY ALL) a USING (league, away_team)
), grid AS (
    SELECT *, exp(-home_mean) * pow(home_mean, h) / factorial(h)
              * exp(-away_mean) * pow(away_mean, a) / factorial(a) AS p
    FROM (SELECT *, unnest(range(11))::INT AS a FROM (SELECT *, unnest(range(11))::INT AS h FROM expected))
)
SELECT league, home_team, away_team, ht_att_strength, ht_def_strength, at_att_strength, at_def_strength,
       100 * sum(p) FILTER (h > a) / sum(p) AS win, 100 * sum(p) FILTER (h < a) / sum(p) AS loose,
       100 * sum(p) FILTER (h = a) / sum(p) AS draw,
       100 * sum(p) FILTER (h > 0 AND a > 0) / sum(p) AS both_score,
       100 * sum(p) FILTER (h + a > 2) / sum(p) AS over_2_5,
       100 * sum(p) FILTER (h + a > 3) / sum(p) AS over_3_5
FROM grid
GROUP BY ALL
