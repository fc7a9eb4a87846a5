-- The columns that follow from the three base phrases alone.
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), phrases AS (
    SELECT doc_id, place,
           concat_ws(
               ' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards, lead(word, 3) OVER onwards, ''
           ) AS phrase
    FROM words
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), matches AS (
    SELECT doc_id, place,
           CASE WHEN phrase = 'under the mit license ' THEN 'mit'
                WHEN phrase = 'apache license version 2 ' THEN 'apache-2'
                WHEN starts_with(phrase, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM phrases
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
