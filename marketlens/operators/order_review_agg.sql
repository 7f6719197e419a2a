SELECT * FROM rev
