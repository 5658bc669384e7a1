"""DuckDB equivalents of the queries in :mod:`milepost.llm.queries` that SQL can express."""

BEST_MATCHES = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

INFILL_DIGESTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS units,
        [('0x' || sha256('7:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS draws
    FROM documents
), placed AS (
    SELECT *, list_sort([draw % (len(units) + 1) FOR draw IN draws[1:2]]) AS cuts,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parted AS (
    SELECT *, coalesce(array_to_string(units[1:cuts[1]], ''), '') AS head,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS tail
    FROM placed
)
SELECT doc_id, len(units) AS n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parted
"""
