WITH names AS (
    SELECT texts['site'] AS site, count(*) AS listings FROM keyed WHERE texts['site'] IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT site, listings, left(site, kept) AS head, substring(site, kept + 1 + skipped) AS tail
    FROM (SELECT *, unnest([0, 1]) AS skipped
          FROM (SELECT *, unnest(generate_series(0, length(site))) AS kept FROM names))
)
SELECT DISTINCT a.site AS name_a, b.site AS name_b, a.listings AS listings_a, b.listings AS listings_b
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.site < b.site
