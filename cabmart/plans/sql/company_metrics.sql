SELECT * FROM company_all
