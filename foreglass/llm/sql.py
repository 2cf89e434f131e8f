"""Reference DuckDB SQL for the corpus queries that have exact results. Assumes that ids are unique."""

# DuckDB slices strings by character, so each byte is represented as two hex digits.
REPEATED_SPANS = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, unnest(range(length(digits) // 2)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (own ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM bytes
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
copies AS (SELECT *, length(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS is_copy FROM windows),
cover AS (SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM copies),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM cover)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

JACCARD_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
),
grams AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS gram FROM texts
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (gram)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

LICENSE_BASE_PHRASES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([
        CASE WHEN words[i : i + 1] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[i : i + 2] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[i : i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR i IN range(1, len(words) + 1)
    ]) AS label
    FROM texts
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

BASE_RULES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS gram
    FROM texts
),
covered AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2])
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)
"""

_ASSIGNMENT = """
assigned_{done} AS (
    SELECT vec_id, point, cluster, centroid, list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i])
                                                       FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids_{done}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_CENTROID_UPDATE = """
centroids_{next} AS (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{done} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY place) AS moved
        FROM (SELECT cluster, place, floor(sum(value) / count(*))::BIGINT AS mean
              FROM (SELECT cluster, unnest(point) AS value, unnest(range(64)) AS place FROM assigned_{done})
              GROUP BY ALL)
        GROUP BY cluster
    ) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, point AS centroid
    FROM points
    QUALIFY cluster < 16
),{"".join(f"{_ASSIGNMENT},{_CENTROID_UPDATE},".format(done=i, next=i + 1) for i in range(3))}{_ASSIGNMENT.format(done=3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""

# Must follow a WITH clause that defines the ``threads`` CTE: one row per ``conv_id`` with its list of ``turns``.
PREFIX_REPORT = """
nodes AS (
    SELECT turns[: depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = len(turns)), '') AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM threads)
    GROUP BY ALL
),
family AS (
    SELECT *, (SELECT conv_id FROM nodes WHERE depth = own.depth - 1 AND prefix = own.prefix[: -2]) AS parent_conv_id,
           (SELECT count(*) FROM nodes WHERE depth = own.depth + 1 AND prefix[: -2] = own.prefix) AS n_children
    FROM nodes own
),
subtrees AS (
    SELECT prefix[: above] AS prefix, count(*) FILTER (n_children = 0) AS n_leaves,
           sum((n_convs - 1) * coalesce(length(prefix[-1].text), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM family)
    GROUP BY 1
)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, sha256(ends) AS ends_sha256
FROM family JOIN subtrees USING (prefix)
"""

THREADS = """
    SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns
    FROM (SELECT conv_id, turn, {'role': coalesce(role, ''), 'text': coalesce(text, '')} AS said FROM conversations)
    GROUP BY conv_id
"""

SHARED_PREFIXES = f"WITH threads AS ({THREADS}),{PREFIX_REPORT}"
