"""DuckDB SQL for the moderation queries. The similarity searches are brute force and only suit small tables."""

TOKENS_EXPR = r"regexp_extract_all(lower(post_text), '[\p{L}\p{N}_]{2,}')"

UNION_SOURCES = """
SELECT * FROM (
    SELECT 'forum' AS platform, row_no, clean_comment AS post_text, category AS sentiment FROM forum_comments
    UNION ALL
    SELECT 'microblog', row_no, clean_text, category FROM microblog_posts
)
WHERE post_text <> '' AND NOT isnan(sentiment)
"""

POST_CORPUS_JOB = f"""
SELECT platform, row_no, row_number() OVER (ORDER BY md5('42:' || platform || ':' || row_no)) - 1 AS sample_no,
       post_text, sentiment
FROM ({UNION_SOURCES})
QUALIFY sample_no < 3000
"""

CSV_ROUND_TRIP = """
SELECT * REPLACE (nullif(post_text, '') AS post_text, if(isnan(sentiment), NULL, sentiment) AS sentiment,
                  nullif(platform, '') AS platform, nullif(lang, '') AS lang, nullif(topic, '') AS topic)
FROM social_posts
"""

POST_AUDIT = f"""
WITH missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({CSV_ROUND_TRIP}))
    ON COLUMNS(*) INTO NAME column_name VALUE n_rows
),
classes AS (
    SELECT column_name, label, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS row_share
    FROM (UNPIVOT social_posts ON hate_speech_flag, spam_flag INTO NAME column_name VALUE label)
    GROUP BY column_name, label
)
SELECT 'missing' AS check_name, column_name, '' AS item, n_rows,
       n_rows / nullif((SELECT count(*) FROM social_posts), 0) AS row_share, NULL::BOOLEAN AS is_rare
FROM missing
UNION ALL
SELECT 'class', column_name, label::VARCHAR, n_rows, row_share, row_share < 0.01 FROM classes
"""

SPLIT_STRATIFIED = """
WITH labelled AS (SELECT * FROM social_posts WHERE post_text <> '' AND hate_speech_flag IN (0, 1)),
classes AS (
    SELECT hate_speech_flag, count(*) AS size, sum(size) OVER () AS n, (n + 4) // 5 AS places
    FROM labelled GROUP BY hate_speech_flag
),
quotas AS (
    SELECT hate_speech_flag, places * size // n + (
        row_number() OVER (ORDER BY places * size % n DESC, hate_speech_flag)
        <= places - sum(places * size // n) OVER ()
    )::INT AS quota
    FROM classes
),
sides AS (
    SELECT *, row_number() OVER (PARTITION BY hate_speech_flag ORDER BY md5('42:' || post_id)) > quota AS trains
    FROM labelled JOIN quotas USING (hate_speech_flag)
)
SELECT post_id, hate_speech_flag, if(trains, 'train', 'test') AS split_name,
       CASE WHEN trains THEN count(*) OVER (PARTITION BY trains)
                             / count(DISTINCT hate_speech_flag) OVER (PARTITION BY trains)
                             / count(*) OVER (PARTITION BY trains, hate_speech_flag) END AS class_weight
FROM sides
"""

TFIDF_VOCABULARY = f"""
WITH training AS (SELECT * FROM social_posts JOIN ({SPLIT_STRATIFIED}) USING (post_id) WHERE split_name = 'train')
SELECT term, count(*) AS total_count, count(DISTINCT post_id) AS post_count,
       ln((1 + (SELECT count(*) FROM training)) / (1 + count(DISTINCT post_id))) + 1 AS idf
FROM (SELECT post_id, unnest({TOKENS_EXPR}) AS term FROM training)
WHERE term NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'it', 'that', 'for', 'on', 'with', 'this')
GROUP BY term
ORDER BY total_count DESC, term
LIMIT 5000
"""

TFIDF = f"""
SELECT post_id, term, term_count,
       term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY post_id)) AS weight
FROM (SELECT *, count(*) AS term_count FROM (SELECT post_id, unnest({TOKENS_EXPR}) AS term FROM social_posts) GROUP BY ALL)
JOIN ({TFIDF_VOCABULARY}) USING (term)
"""

EMBED_TEXTS = f"""
WITH components AS (
    SELECT post_id, unnest(range(32)) AS place, unnest(weights::DOUBLE[]) AS amount
    FROM (SELECT post_id, unnest({TOKENS_EXPR}) AS tensor_name FROM social_posts)
    JOIN (SELECT * FROM model_weights WHERE model_name = 'text_encoder') USING (tensor_name)
),
sums AS (
    SELECT post_id, max(n) AS n_known, list(total ORDER BY place) AS totals, sqrt(sum(total * total)) AS length
    FROM (SELECT post_id, place, count(*) AS n, sum(amount) AS total FROM components GROUP BY ALL)
    GROUP BY post_id
)
SELECT post_id, coalesce(n_known, 0) AS n_known,
       list_transform(range(1, 33), lambda place: if(length > 0, totals[place] / length, 0)) AS embedding
FROM social_posts LEFT JOIN sums USING (post_id)
"""

# The first hateful post matching {condition} for each (platform, lang, topic) group.
FIRST_HATEFUL_POST = """
SELECT min(post_id) AS query_id FROM social_posts
WHERE post_text <> '' AND hate_speech_flag = 1 AND {condition}
GROUP BY platform, lang, topic
"""

POSTS_WITH_TEXT = "SELECT post_id FROM social_posts WHERE post_text <> ''"

SIMILARITY_RANK_EXPR = "(row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, post_id))::INT AS rank_no"

# Both ranking queries expect `seeds` and `corpus` CTEs, and rank the corpus by similarity to each seed.
SEMANTIC_RANKING = f"""
WITH vectors AS ({EMBED_TEXTS})
SELECT query_id, {SIMILARITY_RANK_EXPR}, post_id, similarity
FROM (
    SELECT query_id, c.post_id, list_dot_product(q.embedding, c.embedding) AS similarity
    FROM seeds JOIN vectors q ON q.post_id = query_id JOIN vectors c ON c.post_id <> query_id
    WHERE c.post_id IN (SELECT post_id FROM corpus)
)
"""
LEXICAL_RANKING = f"""
WITH weights AS ({TFIDF}),
shared AS (
    SELECT query_id, c.post_id, sum(q.weight * c.weight) AS overlap
    FROM seeds JOIN weights q ON q.post_id = query_id JOIN weights c USING (term)
    GROUP BY ALL
)
SELECT query_id, {SIMILARITY_RANK_EXPR}, post_id, similarity
FROM (
    SELECT query_id, post_id, coalesce(overlap, 0) AS similarity
    FROM seeds JOIN corpus ON post_id <> query_id LEFT JOIN shared USING (query_id, post_id)
)
"""

SEMANTIC_TOP_K = f"""
WITH seeds AS ({FIRST_HATEFUL_POST.format(condition="true")}), corpus AS ({POSTS_WITH_TEXT})
SELECT * FROM ({SEMANTIC_RANKING}) WHERE rank_no <= 19
"""

LEXICAL_TOP_K = f"""
WITH seeds AS ({FIRST_HATEFUL_POST.format(condition="true")}), corpus AS ({POSTS_WITH_TEXT})
SELECT * FROM ({LEXICAL_RANKING}) WHERE rank_no <= 5
"""

SEMANTIC_NEAREST_NEIGHBOURS = f"""
WITH corpus AS ({POSTS_WITH_TEXT}), seeds AS (SELECT post_id AS query_id FROM corpus WHERE post_id % 20 = 0)
SELECT * FROM ({SEMANTIC_RANKING}) WHERE rank_no <= 3
"""

LEXICAL_NEAREST_NEIGHBOURS = f"""
WITH corpus AS ({POSTS_WITH_TEXT}), seeds AS (SELECT post_id AS query_id FROM corpus WHERE post_id % 20 = 0)
SELECT * FROM ({LEXICAL_RANKING}) WHERE rank_no <= 3
"""

NEIGHBOURS_OF_ALL_HATEFUL_POSTS = f"""
WITH seeds AS (SELECT post_id AS query_id FROM social_posts WHERE post_text <> '' AND hate_speech_flag = 1),
corpus AS ({POSTS_WITH_TEXT})
SELECT * FROM ({SEMANTIC_RANKING})
"""

COSINE_SCORES = f"""
WITH vectors AS (SELECT * FROM ({EMBED_TEXTS}) JOIN social_posts USING (post_id) WHERE post_text <> ''),
seed AS (SELECT * FROM vectors WHERE hate_speech_flag = 1 ORDER BY post_id LIMIT 1)
SELECT (SELECT post_id FROM seed) AS query_id, post_id,
       list_dot_product(embedding, (SELECT embedding FROM seed)) AS similarity
FROM vectors
WHERE EXISTS (FROM seed)
"""

REVIEW_VOLUME = """
SELECT count(*) AS n_posts, count(*) FILTER (report_count > 0) AS n_flagged,
       100000 * (n_flagged + 50) // nullif(n_posts, 0) AS reviews_per_100k
FROM social_posts
WHERE post_text <> ''
"""

TWO_STAGE_MODERATION = f"""
WITH seeds AS ({FIRST_HATEFUL_POST.format(condition="report_count > 0")}), corpus AS ({POSTS_WITH_TEXT})
SELECT query_id AS seed_id, post_id, rank_no, similarity
FROM ({SEMANTIC_RANKING}) JOIN social_posts USING (post_id)
WHERE rank_no <= 19 AND hate_speech_flag = 1 AND report_count <= 0
"""

COMPARE_RETRIEVAL = f"""
WITH corpus AS (SELECT * FROM ({SPLIT_STRATIFIED}) WHERE split_name = 'test'),
seeds AS (SELECT min(post_id) AS query_id FROM corpus WHERE hate_speech_flag = 1),
found AS (
    SELECT 'lexical' AS search_kind, * FROM ({LEXICAL_RANKING}) WHERE rank_no <= 5
    UNION ALL
    SELECT 'semantic', * FROM ({SEMANTIC_RANKING}) WHERE rank_no <= 5
)
SELECT search_kind, rank_no, query_id, post_id, similarity, left(post_text, 100) AS preview,
       count(*) OVER (PARTITION BY post_id) = 2 AS in_both
FROM found JOIN social_posts USING (post_id)
"""
