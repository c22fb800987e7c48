SELECT * FROM cdr
