-- A space, which no word can be, stands for the end token.
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM $lowered_documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
