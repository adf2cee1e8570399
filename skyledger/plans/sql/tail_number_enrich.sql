SELECT hex_ident, parsed_time, n_num, n_num_strict FROM archived
