SELECT * FROM ${scan_table}
