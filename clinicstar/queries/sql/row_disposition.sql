SELECT * FROM row_fates
