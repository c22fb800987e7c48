SELECT * FROM company_all WHERE rank <= 10
