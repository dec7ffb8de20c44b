WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingled AS (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 2, 1))),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3])
    )) AS shingles
    FROM split
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
linked AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM shingled
    UNION
    SELECT reached.doc_id, linked.other_id FROM reached JOIN linked ON linked.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY list_sort(shingles))) AS set_id
FROM shingled JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
