"""Brute-force DuckDB versions of the corpus queries expressible in SQL. Each table is read from a view of the same name."""

_WORDS = r"""(
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
)"""


def _word_windows_sql(width: int) -> str:
    return f"""(
        SELECT doc_id, unnest(range(1, len(words) - {width - 2})) AS start,
               unnest([array_to_string(words[i : i + {width - 1}], ' ') FOR i IN range(1, len(words) - {width - 2})])
                   AS passage
        FROM {_WORDS}
    )"""


SUBSTRING_DEDUP = f"""
WITH repeats AS (
    SELECT doc_id, start FROM {_word_windows_sql(20)} QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM {_WORDS})
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM {_WORDS} LEFT JOIN kept USING (doc_id)
"""

WARC_ROUND_TRIP = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(strlen(payload) >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
"""

QUALITY_RULES = rf"""
WITH texts AS {_WORDS},
repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(start, start + 8)) AS place
        FROM (SELECT * FROM {_word_windows_sql(8)} QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    )
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(line, '[^ \t-\r]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE len(line_words) > 0
),
cleaned AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (boilerplate) AS lost_lines,
           sum(len(line_words)) FILTER (boilerplate)::BIGINT AS lost_words
    FROM (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) > 5 AS boilerplate
        FROM lines
    )
    GROUP BY doc_id
),
judged AS (
    SELECT *, len(words) AS n_words,
           n_words < 20 OR 100 * coalesce(n_repeat_words, 0) > 30 * n_words AS base_failed,
           coalesce(n_words - lost_words < greatest(20, 0.3 * n_words), false) AS depleted
    FROM texts LEFT JOIN repeated USING (doc_id) LEFT JOIN cleaned USING (doc_id)
)
SELECT doc_id, n_words, length(regexp_replace(text, '[ \t-\r]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words, base_failed, NOT base_failed AND NOT depleted AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words, depleted
FROM judged
"""

EMBEDDING_NEAR_DEDUP = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
),
reached (vec_id, target) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links ON one = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(target) AS component_id,
       vec_id = min(target) AS kept
FROM reached GROUP BY vec_id
"""


def _nearest(centroids_table: str) -> str:
    return f"""(
        SELECT vec_id, point, cluster,
               list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centre)]) AS distance
        FROM points, {centroids_table} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
    )"""


def _update_centroids_sql(centroids_table: str) -> str:
    return f"""(
        SELECT cluster, coalesce(mean, centre) AS centre FROM {centroids_table} LEFT JOIN (
            SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY place) AS mean FROM (
                SELECT cluster, place, sum(x) AS total, count(*) AS n
                FROM (SELECT cluster, unnest(point) AS x, unnest(range(64)) AS place FROM {_nearest(centroids_table)})
                GROUP BY ALL
            ) GROUP BY cluster
        ) USING (cluster)
    )"""


CENTROID_CLUSTERING = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
after_0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster, point AS centre
    FROM points QUALIFY cluster < 8
),
{", ".join(f"after_{i + 1} AS MATERIALIZED {_update_centroids_sql(f'after_{i}')}" for i in range(10))}
SELECT vec_id, cluster::INT AS cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM {_nearest("after_10")} JOIN after_10 USING (cluster)
"""

_TERMS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
)"""

RANKED_SEARCH = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings),
scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
