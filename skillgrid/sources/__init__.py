"""Reading and writing tables, JSON documents, workbooks and JDBC tables."""
