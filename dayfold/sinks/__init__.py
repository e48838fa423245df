"""Writers: daily targets (catalog tables or JDBC) and delimited text exports."""
