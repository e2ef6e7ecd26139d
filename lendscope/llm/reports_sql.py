"""DuckDB reference queries for testing the parts of the corpus reports that can be expressed in SQL."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}'), '[^\x20\x09-\x0D]+')"

# Sources hit their upsampling caps in order of size / weight. The correct cutoff between capped and uncapped
# sources is the one that maximises the remaining words per unit of weight.
SOURCE_TARGETS = f"""
    WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source
    ),
    cuts AS (
        SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
            / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
        FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source)
    )
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM cuts)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

WARC_RECORDS = f"""
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string([
            '{_UPPER}234567'[(('0x' || substr(hash, digit // 8 * 10 + 1, 10))::BIGINT >> (35 - digit % 8 * 5)) % 32 + 1]
            FOR digit IN range(32)
        ], '') AS payload_digest,
        if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
    FROM (
        SELECT *, sha1(payload) AS hash, max(page_id) OVER (PARTITION BY payload) AS original
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
"""

# DuckDB has no CRC-32, so this query reads the ids excluded from training from a ``held_out`` view.
UNIGRAM_SCORES = f"""
    WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, ' ')) AS token FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, n
"""

TOP_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    pairs AS (
        SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.steps, other.steps)::BIGINT AS score
        FROM vectors AS asked JOIN vectors AS other ON asked.vec_id % 20 = 0 AND asked.vec_id <> other.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM pairs QUALIFY rank <= 20
"""

URL_RULE_MATCHES = f"""
    WITH rules(rule_host, rule_path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
            ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ),
    urls AS (
        SELECT page_id, translate(part.host, '{_UPPER}', '{_LOWER}') AS host, part.path AS path
        FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages)
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
