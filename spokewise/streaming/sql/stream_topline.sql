SELECT * FROM topline
