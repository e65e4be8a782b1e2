-- A window of 13 words with at most two substitutions holds four unchanged words in a row, which give its alignment.
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}\p{M}]+') AS words FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}\p{M}]+') AS words FROM benchmark
), doc_runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 2)) AS place,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, len(words) - 2)]) AS run
    FROM doc_words
), item_runs AS (
    SELECT item_id, unnest(range(1, len(words) - 2)) AS place,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, len(words) - 2)]) AS run
    FROM item_words WHERE len(words) >= 7
), alignments AS (
    SELECT DISTINCT doc_id, item_id, d.place - i.place AS shift FROM doc_runs d JOIN item_runs i USING (run)
), windows AS (
    SELECT doc_id, item_id, shift, d.words AS ours, i.words AS theirs, least(len(i.words), 13) AS width,
        unnest(range(1, len(i.words) - least(len(i.words), 13) + 2)) AS start
    FROM alignments JOIN doc_words d USING (doc_id) JOIN item_words i USING (item_id)
), passages AS (
    SELECT doc_id, item_id, max(start + width) - min(start) AS words
    FROM windows
    WHERE start + shift >= 1 AND start + shift + width - 1 <= len(ours)
        AND len([k FOR k IN range(start, start + width) IF theirs[k] <> ours[k + shift]]) <= if(width = 13, 2, 0)
    GROUP BY doc_id, item_id, shift
)
SELECT doc_id, count(words) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
    coalesce(max(words), 0)::INTEGER AS longest_overlap
FROM documents LEFT JOIN passages USING (doc_id)
GROUP BY doc_id
