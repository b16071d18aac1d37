"""DuckDB reference queries for some of the corpus jobs. The tests compare each job's output against its query."""

# Lowercase ASCII only; DuckDB's lower() would also change non-ASCII letters.
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 10
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts)
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r,
           (1000000::HUGEINT * a * a // (heads.f::HUGEINT * rests.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts AS rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), enclosed AS (
    SELECT lang, phrase, max(a) AS longer FROM (SELECT lang, a, unnest([head, rest]) AS phrase FROM cuts) GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
LEFT JOIN enclosed USING (lang, phrase)
JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE longer IS NULL OR 100 * longer < 50 * a
QUALIFY rank <= 2000
"""

# The license finding columns that depend only on the three base license names (MIT, Apache and GPL).
BASE_LICENSE_PLACES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place,
           unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3
    FROM texts
), found AS (
    SELECT doc_id, place, CASE WHEN w1 = 'general' THEN 'gpl' ELSE w1 END AS label FROM places
    WHERE w1 IN ('mit', 'apache') AND w2 = 'license' OR w1 = 'general' AND w2 = 'public' AND w3 = 'license'
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY ALL
"""

_ASSIGN_CLUSTERS_SQL = """
members_{n} AS MATERIALIZED (
    SELECT vec_id, point, cluster, centre,
           list_sum(list_transform(range(1, 65), lambda i: (point[i] - centre[i]) * (point[i] - centre[i]))) AS distance
    FROM points, centres_{n}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_SQL = """
means_{n} AS (
    SELECT cluster, place, (sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*) AS mean
    FROM (SELECT cluster, generate_subscripts(point, 1) AS place, unnest(point) AS x FROM members_{n}) GROUP BY ALL
), centres_{next} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centre) AS centre FROM centres_{n}
    LEFT JOIN (SELECT cluster, list(mean::BIGINT ORDER BY place) AS moved FROM means_{n} GROUP BY ALL) USING (cluster)
)"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS point FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centres_0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster, point AS centre FROM points
    QUALIFY cluster < 40
),{"".join(f"{_ASSIGN_CLUSTERS_SQL},{_UPDATE_CENTROIDS_SQL},".format(n=n, next=n + 1) for n in range(5))}{_ASSIGN_CLUSTERS_SQL.format(n=5)}
SELECT vec_id, cluster::INTEGER AS cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM members_5
"""
