SELECT archive_id, round_even(octet_length(content) / 1048576, 1) AS size_mib FROM census_archives
