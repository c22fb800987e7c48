SELECT * FROM inc_fact
