"""Reading and writing: raw tables, CSV marts, partitioned stores, warehouse and JDBC loads."""
