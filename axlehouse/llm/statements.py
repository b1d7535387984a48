"""DuckDB reference queries for results expressible in SQL. They favour clarity over speed."""

_WORDS = r"""
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""
_PLACES = "SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split"

REPEATED_PASSAGES_SQL = f"""
    WITH split AS ({_WORDS}),
    places AS ({_PLACES}),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM places
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        QUALIFY count(*) OVER ahead = 20
    ),
    repeats AS (
        SELECT doc_id, place, true AS is_repeat FROM windows
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
    ),
    kept AS (
        SELECT doc_id, place, word FROM places LEFT JOIN repeats USING (doc_id, place)
        QUALIFY count(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) = 0
    ),
    rests AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM kept GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM split LEFT JOIN rests USING (doc_id)
"""

TEXT_STATISTICS_SQL = rf"""
    WITH split AS ({_WORDS}),
    places AS ({_PLACES}),
    windows AS (
        SELECT doc_id, place, list(word) OVER ahead AS passage FROM places
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    ),
    repeats AS (
        SELECT doc_id, place FROM windows WHERE len(passage) = 3
        QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_covered
        FROM repeats, range(3) AS steps(step) GROUP BY doc_id
    ),
    lined AS (
        SELECT *, [line FOR line IN split(text, chr(10))
                   IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM split
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
    WITH hashed AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS hex, min(page_id) OVER (PARTITION BY hex) AS first_id
        FROM pages
    )
    SELECT page_id, payload_bytes,
           -- Five hexadecimal digits make four of base 32.
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   1 + (CAST('0x' || substr(hex, 1 + 5 * (i // 4), 5) AS BIGINT)
                        >> (15 - 5 * (i % 4))) % 32
               ] FOR i IN range(32)
           ], '') AS payload_digest,
           if(page_id = first_id, 'response', 'revisit') AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM hashed
"""
