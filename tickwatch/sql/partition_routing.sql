SELECT f.landed_file, f.line_no, f.code, m."partition"
FROM coded_frames f LEFT JOIN symbol_partitions m ON f.code = m.code
