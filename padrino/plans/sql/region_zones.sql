SELECT DISTINCT id_region AS region_id, ds_time_zone AS time_zone FROM ops_dim_region
