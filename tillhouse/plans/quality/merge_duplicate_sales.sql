SELECT * EXCLUDE amount FROM sales
