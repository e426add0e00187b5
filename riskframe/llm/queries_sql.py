"""DuckDB SQL equivalents of the ``riskframe.llm.queries`` jobs, or of their leading columns, where SQL allows."""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    stored AS (
        SELECT *, IF(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response_id
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           IF(response_id = page_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
    FROM stored"""

LICENSE_MENTIONS = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    places AS (SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split),
    mentions AS (
        SELECT doc_id, place,
               CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                    WHEN word = 'general' AND lead(word) OVER onward = 'public'
                         AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS family
        FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY family IS NOT NULL)
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
           max(place) AS last_word, coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
    FROM split LEFT JOIN mentions USING (doc_id) GROUP BY doc_id"""

EXACT_DUPLICATES = r"""
    WITH normalised AS (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents)
    SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM normalised"""
