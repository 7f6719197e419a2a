SELECT * FROM pay
