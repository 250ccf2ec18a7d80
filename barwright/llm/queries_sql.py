"""Simple, unoptimized DuckDB reference SQL for the corpus queries that have exact results."""

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXTS_WITHOUT_REPEATED_RUNS = f"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, CAST(unnest(range(len(parts))) AS INTEGER) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
    filled AS (
        SELECT *, regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS content
        FROM lines WHERE content <> ''),
    runs AS (
        SELECT doc_id, number, numbers[size] AS last_number, contents[:size] AS run
        FROM (
            SELECT *, list(content) OVER w AS contents, list(number) OVER w AS numbers FROM filled
            WINDOW w AS (
                PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
            range(1, 4) AS sizes(size)
        WHERE size <= len(contents) AND (size = 3 OR length(array_to_string(run, '')) >= 30)
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS gone
        FROM runs)
    SELECT doc_id,
        if(count(line) = 0, NULL, coalesce(
            string_agg(line, chr(10) ORDER BY lines.number) FILTER (gone IS NULL), '')) AS text,
        coalesce(list(lines.number ORDER BY lines.number) FILTER (gone), []) AS removed_lines
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id"""

ARCHIVED_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload,
            CASE WHEN strlen(html) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS original
        FROM pages)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS s
        FROM (
            SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
            FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS words FROM documents))
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place = 0 OR lead(word, 2) OVER w IS NOT NULL),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (s) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM sizes
        UNION
        SELECT other, origin FROM reached JOIN links ON doc_id = one WHERE origin < other)
    SELECT doc_id, n AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept,
        count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
        count(*) OVER (PARTITION BY content) AS group_size, row_number() OVER w = 1 AS kept,
        sha256(content) AS text_sha256
    FROM (
        SELECT *, regexp_replace(coalesce(text, ''), '{_WHITESPACE_PATTERN}', '', 'g') AS content FROM documents)
    WINDOW w AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id)"""

_ASSIGN_CLUSTERS_SQL = """
    SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
    FROM components JOIN centroids_{0} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1"""

_UPDATE_CENTROIDS_SQL = f"""
    centroids_{{1}} AS MATERIALIZED (
        SELECT cluster, axis, coalesce(mean, c) AS c
        FROM centroids_{{0}} LEFT JOIN (
            SELECT cluster, axis, CAST(floor(sum(x) / count(*)) AS BIGINT) AS mean
            FROM ({_ASSIGN_CLUSTERS_SQL}) JOIN components USING (vec_id) GROUP BY ALL)
        USING (cluster, axis)),"""

EMBEDDING_CLUSTERS = f"""
    WITH kept AS (
        FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    components AS MATERIALIZED (
        SELECT vec_id, unnest(range(64)) AS axis,
            CAST(floor(1024 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS x
        FROM kept),
    centroids_0 AS MATERIALIZED (
        SELECT CAST(cluster AS INTEGER) AS cluster, axis, x AS c
        FROM (SELECT vec_id, rank() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster FROM kept)
        JOIN components USING (vec_id) WHERE cluster < 8),
    {"".join(_UPDATE_CENTROIDS_SQL.format(step, step + 1) for step in range(10))}
    digests AS (
        SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
        FROM centroids_10 GROUP BY cluster)
    SELECT vec_id, cluster, CAST(distance AS BIGINT) AS distance,
        CAST(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
        CAST(sum(distance) OVER () AS BIGINT) AS inertia, centroid_sha256
    FROM ({_ASSIGN_CLUSTERS_SQL.format(10)}) JOIN digests USING (cluster)"""

EMBEDDING_DUPLICATE_GROUPS = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id AS one, b.vec_id AS other
        FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.v, b.v) >= 0.9),
    reached AS (
        SELECT vec_id, vec_id AS origin FROM embeddings
        UNION
        SELECT other, origin FROM reached JOIN links ON vec_id = one WHERE origin < other)
    SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
        min(origin) AS component_id, vec_id = min(origin) AS kept
    FROM reached GROUP BY vec_id"""
