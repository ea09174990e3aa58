"""DuckDB reference SQL used to test the corpus queries, covering the results that SQL can express.

Each input table must be registered as a view of the same name.
"""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_CTE = rf"""
words AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT
        doc_id, unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, two.doc_id AS b, count(*) AS common
        FROM shingles AS one JOIN shingles AS two USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS one ON one.doc_id = a JOIN sizes AS two ON two.doc_id = b
    WHERE 100 * common >= 85 * (one.size + two.size - common)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

# Returns each page's host, path and longest matching rule. The verdict is null if no rule matches.
URL_RULE_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
urls AS (
    SELECT row_number() OVER () AS line, page_id,
           {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule) DESC) = 1
"""

# Applies every permutation of the five filters to the documents, one filter at a time.
FILTER_ORDER_EFFECTS = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, [
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ] AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, letter, strpos(filter_order, letter)::INT AS step,
           [filter_order[place] FOR place IN range(1, step)] AS earlier
    FROM orders, letters WHERE length(filter_order) = 5
),
counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT gone AND NOT failing) AS kept,
           count(*) FILTER (NOT gone AND failing) AS removed,
           count(*) FILTER (gone AND failing) AS redundant,
           count(*) FILTER (array_to_string(fails, '') = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
           count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost
    FROM (SELECT *, list_has_any(fails, earlier) AS gone, list_contains(fails, letter) AS failing FROM judged, steps)
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
"""
