"""Reading inputs (files, catalog, JDBC, SQL over frames), validating them, and loading stages."""
