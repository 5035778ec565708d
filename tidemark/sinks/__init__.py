"""Writers to text folders, message topics, key-value stores, search indexes and JDBC."""
