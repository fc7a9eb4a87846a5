-- The games in which a team chosen by each request plays at home or away.
SELECT DISTINCT request_id, game_id, game_number, game_date, home_team, away_team, fthg, ftag,
       CASE WHEN NOT list_has_any(teams, ['All', away_team]) THEN 'home'
            WHEN NOT list_has_any(teams, ['All', home_team]) THEN 'away'
            ELSE 'both' END AS chosen_side
FROM chart_requests r
JOIN game_statistics g ON g.league = r.league AND g.season = string_split(season_label, '/')[2]
WHERE list_has_any(teams, ['All', home_team, away_team])
