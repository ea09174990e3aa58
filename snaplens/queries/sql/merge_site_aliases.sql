WITH RECURSIVE uses AS (
    SELECT texts['site'] AS site, clean_site_id, count(*) AS listings FROM keyed
    WHERE texts['site'] IS NOT NULL GROUP BY ALL
), names AS (
    SELECT site, sum(listings)::BIGINT AS listing_count FROM uses GROUP BY site
), links AS (
    SELECT DISTINCT a.site AS alias, b.site AS other FROM uses a JOIN uses b USING (clean_site_id)
), reach AS (
    SELECT site, site AS alias FROM names
    UNION SELECT site, other FROM reach JOIN links USING (alias)
)
SELECT own.site, own.listing_count, first(alias ORDER BY aliases.listing_count DESC, alias) AS canonical_site,
    count(*) AS alias_count
FROM reach JOIN names own ON own.site = reach.site JOIN names aliases ON aliases.site = alias
GROUP BY ALL
