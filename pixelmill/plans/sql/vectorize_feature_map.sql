SELECT map_id, if(is_well_formed, pixels, NULL) AS features FROM checked_maps
