"""Reference DuckDB SQL for the corpus jobs, using brute-force comparison of all candidate pairs."""

from string import ascii_lowercase, ascii_uppercase

_TO_LOWER_CASE = f"'{ascii_uppercase}', '{ascii_lowercase}'"


def _connected_components_sql(nodes_table: str) -> str:
    """Return CTEs for connected components. Requires a symmetric ``links`` (one, other) table."""
    return f"""
    reach(id, root) AS (
        SELECT id, id FROM {nodes_table}
        UNION
        SELECT links.other, reach.root FROM reach JOIN links ON links.one = reach.id
        WHERE reach.root < links.other
    ),
    components AS (SELECT id, min(root) AS component_id FROM reach GROUP BY id)"""


SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE
    texts AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), {_TO_LOWER_CASE}), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    words AS (
        SELECT id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    ),
    shingles AS (
        SELECT DISTINCT id, string_agg(word, ' ') OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM words QUALIFY place <= greatest(n_words - 5, 0)
    ),
    sizes AS (SELECT id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
    shared AS (
        SELECT a.id AS one, b.id AS other, count(*) AS n_common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY a.id, b.id
    ),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.id = one JOIN sizes b ON b.id = other
        WHERE 100 * n_common >= 75 * (a.n + b.n - n_common)
    ),{_connected_components_sql("texts")}
SELECT id AS doc_id, n AS n_shingles, component_id FROM sizes JOIN components USING (id)
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE
    vectors AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS parts FROM embeddings),
    directions AS MATERIALIZED (
        SELECT * FROM vectors
        WHERE len([part FOR part IN parts IF isfinite(part)]) = len(parts)
            AND len([part FOR part IN parts IF part != 0]) > 0
    ),
    links AS (
        SELECT a.id AS one, b.id AS other FROM directions a JOIN directions b USING (label)
        WHERE a.id != b.id AND list_cosine_similarity(a.parts, b.parts) >= 0.93
    ),{_connected_components_sql("vectors")}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON one = id GROUP BY id, component_id
"""

# The verdict is null when no rule matches, in which case the job falls back to host reputation.
RULE_VERDICTS = f"""
WITH
    rules(rule_host, rule_path, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
            ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    ),
    parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER_CASE})
                AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _crc32_sql(column: str) -> str:
    """Return SQL for the bitwise CRC-32 (reflected IEEE polynomial) of a number's decimal form."""
    steps = f"[[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN split({column}::VARCHAR, '')]"
    return f"""xor({0xFFFFFFFF}, list_reduce(
        list_prepend({0xFFFFFFFF}, flatten({steps})),
        lambda crc, octet: xor(xor(crc, octet) >> 1, (xor(crc, octet) & 1) * {0xEDB88320})
    ))"""


CONVERSATION_TRIE = f"""
WITH
    turns AS (
        SELECT conv_id, turn,
            struct_pack(role := coalesce(role, ''), text := coalesce(text, '')) AS said
        FROM conversations
    ),
    originals AS (
        SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS said FROM turns GROUP BY ALL
    ),
    checksums AS (SELECT conv_id, {_crc32_sql("conv_id")} AS crc FROM originals),
    rebuilt AS (
        SELECT conv_id, list_concat(base.said[1:crc % 6], own.said[crc % 6 + 1:]) AS said
        FROM originals own JOIN checksums USING (conv_id)
        LEFT JOIN originals base(base_id, said) ON base_id = conv_id - conv_id % 100
    ),
    members AS (SELECT conv_id, said, unnest(range(len(said) + 1)) AS depth FROM rebuilt),
    nodes AS (
        SELECT said[1:depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
            string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(said) = depth) AS ends
        FROM members GROUP BY ALL
    ),
    families AS (
        SELECT path[1:depth - 1] AS path, count(*) AS n_children
        FROM nodes WHERE depth > 0 GROUP BY 1
    ),
    below AS (
        SELECT path[1:unnest(range(depth + 1))] AS top, n_children IS NULL AS is_leaf,
            (n_convs - 1) * coalesce(length(path[-1].text), 0) AS saved
        FROM nodes LEFT JOIN families USING (path)
    ),
    subtrees AS (
        SELECT top AS path, count(*) FILTER (is_leaf) AS n_leaves,
            sum(saved)::BIGINT AS saved_tokens
        FROM below GROUP BY top
    )
SELECT nodes.conv_id, depth, parent_conv_id, n_convs, coalesce(n_children, 0) AS n_children,
    n_leaves, saved_tokens, sha256(coalesce(ends, '')) AS ends_sha256
FROM nodes JOIN subtrees USING (path) LEFT JOIN families USING (path)
LEFT JOIN (SELECT path AS above, depth + 1 AS under, conv_id AS parent_conv_id FROM nodes)
    ON under = depth AND above = path[1:depth - 1]
"""


def _tokenize_sql(table: str, id_column: str) -> str:
    return rf"""
        SELECT {id_column}, unnest(regexp_extract_all(
            translate(text, {_TO_LOWER_CASE}), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM {table}"""


BEST_LEXICAL_MATCHES = f"""
WITH
    written AS ({_tokenize_sql("documents", "doc_id")}),
    held AS (SELECT doc_id, term, count(*) AS tf FROM written GROUP BY ALL),
    asked AS ({_tokenize_sql("benchmark", "item_id")}),
    lengths AS (SELECT doc_id, sum(tf) AS n FROM held GROUP BY doc_id),
    corpus AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
    norms AS (SELECT doc_id, 25 + 75 * n * n_documents // n_terms AS m FROM lengths, corpus),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM held, corpus GROUP BY term, n_documents
    ),
    scores AS (
        SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
        FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
        GROUP BY item_id, doc_id
    )
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

UNIGRAM_SCORES = rf"""
WITH
    tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), {_TO_LOWER_CASE}), '[^\x20\x09-\x0D]+'
        ), '')) AS token
        FROM (SELECT *, {_crc32_sql("doc_id")} % 7 = 2 AS held_out FROM documents)
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    corpus AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus GROUP BY doc_id, held_out, n
"""
