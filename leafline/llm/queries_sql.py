"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

QUALITY_RESULTS = r"""
    WITH docs AS (
        SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(len(words) - 2)) AS start,
               unnest([array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(len(words) - 2)]) AS phrase
        FROM docs
    ), repeats AS (
        SELECT doc_id, count(DISTINCT start + step) AS n_repeated
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
        GROUP BY doc_id
    ), lines AS (
        SELECT doc_id, source, md5(body) AS version, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n,
               regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D\p{P}]+', '', 'g'), '[0-9]+', '0', 'g')
               AS plain
        FROM (SELECT *, unnest(string_split(body, chr(10))) AS line FROM docs)
    ), marked AS (
        SELECT *, plain <> '' AND (count(DISTINCT version) OVER (PARTITION BY source, plain) > 10
                                   OR count(DISTINCT version) OVER (PARTITION BY plain) > 100) AS goes
        FROM lines
    ), by_lines AS (
        SELECT doc_id, count(line) FILTER (n > 0) - count(DISTINCT line) FILTER (n > 0) AS n_dup_lines,
               count(*) FILTER (goes) AS n_removed_lines, sum(if(goes, 0, n))::BIGINT AS n_kept_words
        FROM marked GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
           coalesce(n_repeated, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           NOT base_failed AND n_kept_words >= 50 AND 2 * n_kept_words >= n_words AS kept,
           n_removed_lines, n_kept_words
    FROM docs JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

_TERMS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
    items AS (SELECT item_id, {_TERMS} AS words, least(len(words), 13) AS width FROM benchmark),
    sought AS (
        SELECT item_id, unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)])
               AS phrase
        FROM items WHERE width > 0
    ), windows AS (
        SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
               unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
        FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
    ), hits AS (
        SELECT doc_id, len(list_distinct(flatten(list(range(start, start + width))))) AS n_covered,
               count(DISTINCT item_id) AS n_found,
               string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
        FROM windows JOIN sought USING (phrase) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_covered, 0) AS n_hit, coalesce(n_found, 0) AS n_items,
           sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = r"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
               unnest([md5(array_to_string(words[i + 1 : i + 50], ' ')) FOR i IN range(len(words) - 49)]) AS passage
        FROM docs
    ), started AS (
        SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS starts_repeat FROM placed
    ), judged AS (
        SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
        FROM started
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL)
                  AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM referring
"""
