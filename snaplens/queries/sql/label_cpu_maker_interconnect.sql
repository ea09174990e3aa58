SELECT row_id, cpu_vendor, manufacturer_group, family AS interconnect_family FROM labelled
