WITH stored AS (
    SELECT league, 'team_games' AS dataset, count(*) AS row_count, NULL::BIGINT AS first_id
    FROM team_games GROUP BY league
    UNION ALL
    SELECT league, 'game_statistics', count(*), NULL FROM game_statistics GROUP BY league
    UNION ALL
    SELECT league, 'fixtures', count(*),
           first(game_id ORDER BY game_date NULLS LAST, home_team, away_team, game_id) FILTER (NOT played)
    FROM fixtures GROUP BY league
    UNION ALL
    SELECT league, 'poisson_probabilities', count(*), min(forecast_id) FROM poisson_probabilities GROUP BY league
), headers (dataset, header) AS (
    VALUES ('team_games', 'C,FORM,GC,GCCUM,GD,GS,GSCUM,PTS,RES,ST,gameNumber,matchDay,season,team'),
           ('game_statistics', 'APKC,APKGC,APKGS,APKST,FTAG,FTHG,HPKC,HPKGC,HPKGS,HPKST,avgGoalCAA,avgGoalCHH,'
               || 'avgGoalSAA,avgGoalSHH,awayTeam,date,gameNumber,game_id,homeTeam,season'),
           ('fixtures', 'awayTeam,date,game_id,homeTeam,played,season'),
           ('poisson_probabilities', '>2.5,>3.5,aTAttStrength,aTDefStrength,awayTeam,bothScore,draw,forecast_id,'
               || 'hTAttStrength,hTDefStrength,homeTeam,loose,win')
)
SELECT league, dataset, coalesce(row_count, 0) AS row_count, header, first_id
FROM (SELECT DISTINCT league FROM stored) CROSS JOIN headers LEFT JOIN stored USING (league, dataset)
