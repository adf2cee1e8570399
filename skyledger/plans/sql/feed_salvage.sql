SELECT * EXCLUDE (source, connection_id, n_num_strict) FROM enriched WHERE source = 'glued'
