SELECT coalesce(texts['processor_generation'], '') AS processor_generation,
    coalesce(texts['accelerator'], '') AS accelerator,
    coalesce(texts['interconnect_family'], '') AS interconnect_family, count(*) AS listing_count
FROM keyed GROUP BY 1, 2, 3
HAVING count(*) * 200 >= (SELECT count(*) FROM keyed)
